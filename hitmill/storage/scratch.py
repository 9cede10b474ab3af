"""Scratch space on shared storage, for intermediate results that must survive executor loss.

Each application creates its own directory under `spark.checkpoint.dir` and deletes only that
directory on exit.
"""

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from hitmill.storage.files import get_fs_and_path, write_parquet

_folders_in_scope: contextvars.ContextVar[list[str]] = contextvars.ContextVar(
    "folders_in_scope"
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that every executor can access."""
    path = f"{_get_application_folder(_get_shared_root(spark))}/{label}-{uuid.uuid4().hex[:12]}"
    _folders_in_scope.get([]).append(path)
    return path


def materialize(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Compute a DataFrame once and read it back from shared storage, truncating its lineage.

    Unlike a checkpoint, the copy is columnar and has a known size, so downstream steps benefit
    from column pruning and Spark can choose join strategies by size.
    """
    return write_parquet(df, new_scratch_path(df.sparkSession, label), rows_per_file)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit. Required for long-running streams."""
    paths: list[str] = []
    token = _folders_in_scope.set(paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_and_clean_up(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate scratch directories it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return write_parquet(compute(), path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitmill-"))
    return sc.getCheckpointDir()


@functools.cache
def _get_application_folder(root: str) -> str:
    fs, hadoop_path = get_fs_and_path(
        SparkSession.active(), f"{root}/hitmill-{uuid.uuid4().hex[:12]}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()
