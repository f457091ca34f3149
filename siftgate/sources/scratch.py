"""Scratch folders on shared storage, so that intermediate data survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from siftgate.functions.sql import aliased


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a new folder under `spark.checkpoint.dir`. It is removed when the application exits."""
    file_system, path = resolve_hadoop_path(
        spark, f"{_get_scratch_root(spark).rstrip('/')}/siftgate_{uuid.uuid4().hex}"
    )
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return path.toString()


@contextmanager
def borrowed_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder and delete it after the block, so that long-running streams do not accumulate files."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        _delete_scratch_folder(spark, folder)


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint. `rows` may be derived from that checkpoint."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        materialized_df = materialize(rows, self._folder)
        if previous_folder:
            _delete_scratch_folder(rows.sparkSession, previous_folder)
        return materialized_df


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` as Parquet to a new scratch folder, or to the given empty one, and read them back.

    This truncates the lineage. Downstream steps benefit from column pruning, and Spark has accurate size statistics
    when it picks a join strategy.
    """
    spark = rows.sparkSession
    folder = folder or create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, folder: str | None = None, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return small aggregate metrics, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *aliased(**aggregates)), folder
    )
    return materialized_df, observation.get


def resolve_hadoop_path(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and the fully qualified path for `folder`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by `create_scratch_folder`."""
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def _get_scratch_root(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root
    if spark_context.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    # In local mode all tasks run on this machine, so the local temp directory is safe to use.
    return f"file:{Path(tempfile.gettempdir()).resolve()}"
