"""Scans that check their input before anything is computed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """A table lacks columns the job requires."""


def validated_scan(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """Read `path`, check every required column exists, keep them in the required order.

    Raises FileNotFoundError when the table is absent and MissingColumnsError
    (a ValueError) naming the missing columns in sorted order.
    """
    try:
        df = spark.read.parquet(path)
        columns = set(df.columns)
    except AnalysisException as e:
        if (e.getCondition() or "").startswith("PATH_NOT_FOUND"):
            raise FileNotFoundError(f"file not found: {path}") from e
        raise
    missing = sorted(set(required) - columns)
    if missing:
        raise MissingColumnsError(f"{path} is missing required columns: {', '.join(missing)}")
    return df.select(*required)
