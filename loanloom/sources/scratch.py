"""Scratch space in the cluster's shared checkpoint directory.

Data written here is readable by all executors and survives executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.folders import ManagedFolders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The current scratch subfolder. Each `tidy_scratch` block has its own, isolated from other threads.
_SUBFOLDER = ContextVar("scratch_subfolder", default="loanloom")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    sc = spark.sparkContext
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanloom-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a folder, database or view name that is unique across runs."""
    return f"{label}_{uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory. `label` is only for readability."""
    return f"{get_checkpoint_dir(spark)}/{_SUBFOLDER.get()}/{unique_name(label)}"


def materialize_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder with the rows as Parquet and read them back."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in scratch space and truncate its lineage.

    Uses Parquet rather than `checkpoint()` so that downstream steps can prune columns and Spark
    plans joins from the actual size instead of a compounded estimate.
    """
    return materialize_parquet(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the `with` block on exit.

    DataFrames returned by jobs inside the block may depend on that data, so consume them there.
    """
    subfolder = unique_name("loanloom")
    managed_folders = ManagedFolders(spark)
    folder = managed_folders.make(f"{get_checkpoint_dir(spark)}/{subfolder}")
    token = _SUBFOLDER.set(subfolder)
    try:
        yield
    finally:
        _SUBFOLDER.reset(token)
        managed_folders.remove(folder)
