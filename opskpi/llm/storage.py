"""Intermediate tables in the session's shared checkpoint folder.

Writing a table and reading it back cuts the lineage: an executor lost later
costs a read of files that every executor can reach, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from opskpi.sources.workdir import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder under the checkpoint directory and read back."""
    path = f"{job_dir(df.sparkSession, name)}/data"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
