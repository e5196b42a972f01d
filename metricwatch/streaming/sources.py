"""Streaming sources: the message bus and tables arriving as files.

On a cluster the metric topics come from Kafka; connection properties are
passed to the reader unchanged.  Offline, the same records arrive as Parquet
files in a folder, read by Spark's file stream source with the bus's schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

EARLIEST = "earliest"
LATEST = "latest"


def kafka_topic_source(spark: SparkSession, topic: str, options: Mapping[str, str], *,
                       starting: str = LATEST) -> DataFrame:
    """One Kafka topic as a stream of raw records; ``options`` go to the reader unchanged.

    Needs the Kafka connector on the classpath.  A new query starts at the
    latest offsets unless told otherwise; a restarted one resumes from its
    checkpoint.
    """
    return bus_columns(spark.readStream.format("kafka").options(**reader_options(topic, options, starting)).load())


def reader_options(topic: str, options: Mapping[str, str], starting: str = LATEST) -> dict[str, str]:
    """Options of the Kafka reader; the given ones come last and so override the defaults."""
    return {"subscribe": topic, "startingOffsets": starting, **options}


def bus_columns(records: DataFrame) -> DataFrame:
    """Records with the connector's column names in the layout of ``MESSAGE_SCHEMA``."""
    return records.withColumnRenamed("timestampType", "timestamp_type").select(*MESSAGE_SCHEMA.fieldNames())


def file_stream(spark: SparkSession, folder: str, name: str | None = None,
                schema: T.StructType | str | None = None, *,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table arriving as Parquet files under ``folder``, as a stream.

    With ``name`` only the table ``<name>.parquet`` of the folder is read, be it
    one file or a folder of part files; without it every Parquet file below the
    folder is, which suits a landing folder that receives new files.  The
    schema is taken from the data when not given; file streams need it up front.
    """
    base = folder.rstrip("/")
    table = (spark.read.parquet(f"{base}/{name}.parquet") if name else
             spark.read.option("recursiveFileLookup", "true").parquet(base) if schema is None else None)
    reader = spark.readStream.schema(schema if schema is not None else table.schema)
    if name and any(f.endswith(f"/{name}.parquet") for f in table.inputFiles()[:1]):
        reader = reader.option("pathGlobFilter", f"{name}.parquet")  # one file among other tables
    elif name:
        base = f"{base}/{name}.parquet"
    else:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(base)


def file_topic_source(spark: SparkSession, folder: str, topic: str, *,
                      table: str = "metric_messages") -> DataFrame:
    """One topic of a message table that arrives as files, from the earliest file."""
    return file_stream(spark, folder, table, MESSAGE_SCHEMA).filter(F.col("topic") == topic)
