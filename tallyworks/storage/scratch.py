"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Written results outlive any executor, cut the lineage of iterative jobs, and give the optimizer
true sizes to plan the next step with. Each gets a new folder of its own, and only such folders
are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyworks.storage.filesystem import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _unique_folder_name() -> str:
    return f"tallyworks-{uuid.uuid4().hex}"


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = TemporaryFolder(
            spark, f"file:{tempfile.gettempdir()}/{_unique_folder_name()}"
        ).path
    if sc.getCheckpointDir() is None:
        # Spark's ALS only truncates its lineage if the SparkContext has a checkpoint directory.
        sc.setCheckpointDir(root)
    return root


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{scratch_root(spark)}/{_unique_folder_name()}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path, cleaned up when the enclosing ``scratch_scope`` or Spark exits."""
    folder = _create_scratch_folder(spark)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return f"{folder.path}/{name}"


@contextmanager
def temporary_path(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a scratch path that is deleted when the ``with`` block exits."""
    folder = _create_scratch_folder(spark)
    try:
        yield f"{folder.path}/{name}"
    finally:
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch paths allocated inside the ``with`` block and delete them on exit."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it to scratch storage and return a DataFrame that reads it back.

    If the result must outlive a ``scratch_scope``, pass a ``path`` allocated before entering it.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
