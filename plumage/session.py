"""Session helpers: shared scratch space and table round trips."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders handed out by ``run_folder`` inside the innermost ``temporary_tables`` block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write lineage cuts, stream checkpoints and intermediate tables under
    it, so that they survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that every "
                           "executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/plumage/{name}/{uuid.uuid4().hex}"
    if (made := _temporary.get()) is not None:
        made.append(folder)
    return folder


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, when the block ends, the fresh run folders that jobs were given inside it.

    What is needed later must be written to a folder taken before the block.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            files, own = file_system(spark, folder)
            files.delete(own, True)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    An existing path is an error unless ``mode`` says otherwise: jobs write
    into fresh work folders and never replace what they did not make.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark._jsc.hadoopConfiguration()), own


def exists(spark: SparkSession, path: str) -> bool:
    files, own = file_system(spark, path)
    return files.exists(own)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet, creating its parent folder."""
    files, own = file_system(spark, source)
    new = file_system(spark, target)[1]
    files.mkdirs(new.getParent())
    if files.exists(new) or not files.rename(own, new):
        raise FileExistsError(f"cannot move {source} to {target}")


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows out evenly to ``partitions``, by default ``spark.sql.shuffle.partitions``.

    Tokenisation and tree induction need even partitions, which input files
    seldom give.  The number is a setting and does not follow the input's size
    or layout, so a seeded forest draws the same samples whatever the files.
    """
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
