"""Intermediate results, kept in shared storage so that they survive the loss of an executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

Action = Callable[[], object]


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that exists until the application ends."""
    folder = Folder(spark, f"{get_shared_root(spark)}/scratch-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder.path


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Create a shared scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputing it or to truncate its lineage in a loop."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize an aggregate as Parquet before joining it back to its larger source.

    Spark then knows its actual size. A small aggregate is broadcast before the other side is
    shuffled at all; a large one is reshuffled, which is the only case where Spark splits skewed keys.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, *actions: Action) -> list:
    """Run independent Spark actions concurrently and return their results.

    The actions inherit the caller's job group, so cancelling the group cancels them. All actions
    finish before the first failure is raised.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
