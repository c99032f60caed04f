"""Session construction and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime sizes
# (broadcast when a side turns out small, split skewed partitions otherwise).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The jobs build plans of hundreds of operators; recording the Python call site of
    # every DataFrame call (only used to annotate error messages) doubles the cost of
    # building them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state (seen PO lines, per-supplier totals) lives in RocksDB on local
    # disk with checkpointed changes, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "procurelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    base = tempfile.mkdtemp(prefix="procurelens-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the scratch root for one run."""
    return f"{scratch_root(spark)}/procurelens/{purpose}-{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """The same folder under the scratch root for every run of a job over ``tables_dir``."""
    return f"{scratch_root(spark)}/procurelens/{purpose}-{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir.rstrip('/')).hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the scratch root and return the written table.

    Cuts the lineage of iterative jobs: later steps read the shared copy, so losing an
    executor never repeats the work before it.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
