"""Spark session builders and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every Column more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolated class loaders, every stream would recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A few concurrent streams exceed the default of 100 classes, then recompile in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the plan description after each stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's default settings, which do not affect job results."""
    merged = {**_DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tickdock").config(map=merged).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "8g",
    }
    return build_session({**local_settings, **(settings or {})})


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickdock-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    the actual size of the result instead of an estimate.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` in a new scratch folder using :func:`write_and_reload`."""
    return write_and_reload(df, scratch_folder(df.sparkSession, prefix))
