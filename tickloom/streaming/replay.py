"""Replay an archived log as a stream, to backfill or verify a streaming service."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tickloom.settings import REPLAY_FILE_ROWS, SHUFFLE_PARTITIONS
from tickloom.sources.folders import Folder
from tickloom.workspace import create_scratch_folder


def replay(df: DataFrame, order_by: Sequence[Column | str] = ("seq",)) -> DataFrame:
    """Return ``df`` as a file stream of bounded micro-batches, delivered in ``order_by`` order.

    The rows are staged once as range-partitioned files, so filter and project ``df`` first. Each
    batch reads one file per task, so batch size scales with the cluster. Rows with equal sort keys
    stay in the same batch.
    """
    spark = df.sparkSession
    num_tasks = SHUFFLE_PARTITIONS.get(spark)
    num_batches = max(
        1, math.ceil(df.count() / (num_tasks * REPLAY_FILE_ROWS.get(spark)))
    )
    staging_folder = Folder(spark, f"{create_scratch_folder(spark)}/log")
    df.repartitionByRange(num_batches * num_tasks, *order_by).write.parquet(
        staging_folder.path
    )
    staging_folder.date_by_name()
    reader = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", num_tasks)
    return reader.parquet(staging_folder.path)
