"""Session helpers: a local session for tools and tests, and the shared work folder.

Jobs that must cut lineage or keep streaming checkpoints write below the folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must name shared
storage; only a local-mode session gets a fresh temporary folder when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Work folders of this process.
_made: set[str] = set()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "metricwatch") -> SparkSession:
    """A local-mode session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new temporary folder is created and
    registered; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="metricwatch-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    _made.add(path)
    return path


def remove_work_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``work_folder`` made in this run; any other path is refused."""
    if path not in _made:
        raise ValueError(f"not a work folder of this run: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)


def recommended_conf(input_bytes: int, total_cores: int, *,
                     target_partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Settings for a cluster session sized to the input, for ``spark-submit --conf``.

    File splits aim at ``target_partition_bytes`` each, so a task's share fits
    executor memory whatever the data volume.  Shuffles here move projected
    columns after map-side aggregation, about a quarter of the input at most,
    so the shuffle partition count is sized for that, kept between three waves
    of the cores and 100k; adaptive execution coalesces it down and splits
    partitions where one key (a hot host or topic) holds much more than its
    share.  Arrow batches stay at 10k rows, which bounds the memory of each
    Python decoding task.
    """
    by_volume = -(-input_bytes // (4 * target_partition_bytes))
    shuffle_parts = min(max(total_cores * 3, by_volume), 100_000)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(int(shuffle_parts)),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
