"""Make this package importable by the Python workers that run grouped pandas code.

`applyInPandas` pickles the group function by reference, so every Python
worker must be able to import `opskpi`. On a cluster the package must be
installed on the executors (a wheel) or shipped with `--py-files` at submit
time; a clear error says so otherwise. A local-mode session, whose workers run
on this machine, gets the package zipped once and added with
`SparkContext.addPyFile`.
"""

from __future__ import annotations

import os
import site
import sys
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def _installed() -> bool:
    roots = [Path(p).resolve() for p in site.getsitepackages() + [site.getusersitepackages()]]
    return any(root in _PACKAGE_DIR.parents for root in roots)


def _on_worker_path() -> bool:
    parent = str(_PACKAGE_DIR.parent)
    return parent in os.environ.get("PYTHONPATH", "").split(os.pathsep)


def _zip_package() -> str:
    target = Path(tempfile.mkdtemp(prefix="opskpi-pyfiles-")) / f"{_PACKAGE_DIR.name}.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(_PACKAGE_DIR.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, path.relative_to(_PACKAGE_DIR.parent))
    return str(target)


def ensure_on_workers(spark: SparkSession) -> None:
    """Ship the package to the executors unless they can already import it."""
    sc = spark.sparkContext
    app = sc.applicationId
    shipped_at_submit = bool(sc.getConf().get("spark.submit.pyFiles", "")) or not _PACKAGE_DIR.is_dir()
    if app in _shipped or shipped_at_submit or _installed() or _on_worker_path():
        return
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "the opskpi package is not importable on the executors: install it there "
            "or pass it with --py-files when submitting the application"
        )
    sc.addPyFile(_zip_package())
    _shipped.add(app)
    if str(_PACKAGE_DIR.parent) not in sys.path:
        sys.path.append(str(_PACKAGE_DIR.parent))
