"""Reading the Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def read_if_present(spark: SparkSession, path: str, source: str = "parquet") -> DataFrame | None:
    """The data at ``path``, or None if nothing was ever written there; any other failure is raised."""
    try:
        return spark.read.format(source).load(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
