"""Making this package importable in the Python workers that run Arrow-batched tasks.

Functions handed to ``mapInArrow`` are pickled by reference to their module, so
workers must be able to import ``metricwatch``.  When the package is installed
on every node that already holds; when it is imported from a source checkout
that only the driver sees, it is zipped once per SparkContext and added with
``addPyFile``, which is how ``--py-files`` ships Python code.

Workers outlive their tasks.  What tasks remember for later ones of their kind is
dropped when an operator that has no use for it starts.
"""

from __future__ import annotations

import os
import sys
import tempfile
import threading
import zipfile
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[int] = set()
# Drop what tasks in this process remember.
_forget: list[Callable[[], None]] = []


def _package_root() -> str:
    import metricwatch
    return os.path.dirname(os.path.abspath(metricwatch.__file__))


def _installed(root: str) -> bool:
    parent = os.path.dirname(root)
    return any(os.path.abspath(p) == parent and ("site-packages" in p or "dist-packages" in p)
               for p in sys.path if p)


def ensure_on_workers(spark: SparkSession) -> None:
    """Ship the package to the workers of ``spark`` unless it is installed there."""
    root = _package_root()
    if _installed(root):
        return
    sc = spark.sparkContext
    with _lock:
        if id(sc) in _shipped:
            return
        fd, path = tempfile.mkstemp(prefix="metricwatch-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        z.write(full, os.path.relpath(full, os.path.dirname(root)))
        sc.addPyFile(path)
        _shipped.add(id(sc))


def remembered(cached: Callable) -> Callable:
    """Mark a function under ``lru_cache`` whose results are dropped by ``release_memory``."""
    _forget.append(cached.cache_clear)
    return cached


def release_memory() -> None:
    """Drop what earlier tasks remembered in this Python worker and give its unused buffers back to the system."""
    for forget in _forget:
        forget()
    pa.default_memory_pool().release_unused()
