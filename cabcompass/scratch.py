"""Stage and checkpoint intermediate results on shared storage so that they survive executor loss."""

import tempfile
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cabcompass.files import Folder, TemporaryFolder
from cabcompass.session import temporary_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not sc.getCheckpointDir():
        if not (configured_dir or sc.master.startswith("local")):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        parent_dir = Folder(
            spark, configured_dir or tempfile.mkdtemp(prefix="cabcompass-")
        )
        sc.setCheckpointDir(TemporaryFolder(parent_dir, "checkpoints").uri)
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that lasts for the lifetime of the application."""
    return TemporaryFolder(Folder(spark, get_checkpoint_dir(spark)), label).uri


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large intermediate result as Parquet so that downstream steps read only what they need."""
    return _written(df, create_scratch_dir(df.sparkSession, label))


class Workspace:
    """Staging area that frees disk space as early as possible in jobs with several large steps.

    Each step's shuffle files are deleted as soon as its output is written. Staged tables are deleted
    when the `with` block exits.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._label = label
        self._folder = TemporaryFolder(Folder(spark, get_checkpoint_dir(spark)), label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is only needed inside the `with` block."""
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return _written(df, TemporaryFolder(self._folder, "step").uri)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that remains available after the `with` block exits."""
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return stage(df, self._label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a moderately sized intermediate result once and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get
