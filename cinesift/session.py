"""Session settings and shared-storage helpers used by every job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# SQL settings the jobs rely on. Duplicate JSON keys keep their last value, as a
# JSON reader does; the rest enable adaptive re-planning (runtime join choice,
# skew splitting, partition coalescing).
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(app_name: str = "cinesift", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``driver_memory`` matters on a local master, where the tasks run inside the
    driver's JVM (Spark's default heap there is 1 GB).
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the record parser needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# folders made for local sessions that have no checkpoint folder, by application
_local_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A local master without that setting gets one temporary folder for the session, and
    the session's own settings stay as they are. On a cluster the setting is required,
    since other machines do not see a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; configure a checkpoint folder that all executors share")
    application = spark.sparkContext.applicationId
    if application not in _local_folders:
        _local_folders[application] = tempfile.mkdtemp(prefix="cinesift-")
    return _local_folders[application]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's default outputs, under the shared folder."""
    return f"{shared_folder(spark)}/cinesift/{name}-{uuid.uuid4().hex[:12]}"


def table_of_rows(spark: SparkSession, rows: Sequence[tuple], columns: dict[str, pa.DataType]) -> DataFrame:
    """Rows from the driver as a table whose size the planner knows.

    Joins broadcast it while it is below the broadcast threshold. A table made from a plain
    Python list counts as huge instead, so that joins would shuffle the other side.
    """
    values = list(zip(*rows, strict=True)) or [()] * len(columns)
    return spark.createDataFrame(pa.table({name: pa.array(v, kind) for (name, kind), v in zip(columns.items(), values, strict=True)}))


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of a result that several actions reuse.

    The result is written once as a Parquet table in a fresh folder under the shared
    folder and read back, so later actions neither recompute it nor depend on executors
    that may be lost, and Spark knows its size when it plans them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_observed(df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
    """``materialize`` that also returns aggregate ``metrics`` measured while writing.

    The metrics ride along the materializing job (``DataFrame.observe``), so a
    profile of the result costs no extra pass.
    """
    seen = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    stored = materialize(df.observe(seen, *[m.alias(k) for k, m in metrics.items()]), name)
    return stored, dict(seen.get)
