"""Readers for the platform's input tables, using their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.schemas import TABLE_SCHEMAS
from tickloom.settings import STREAM_BATCH_BYTES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` (file or directory) with filter and projection pushdown."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same directory."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bounded: bool = True
) -> DataFrame:
    """Read a table as a stream, oldest file first, in micro-batches of ``STREAM_BATCH_BYTES``.

    If ``bounded`` is false, each micro-batch includes all available rows.
    """
    options = {"maxBytesPerTrigger": STREAM_BATCH_BYTES.get(spark)} if bounded else {}
    # The batch read fails fast on an invalid path, where a stream would wait indefinitely.
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema).options(
        **options
    )
    # A plain path must be a directory, while a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_jdbc_table(
    spark: SparkSession,
    name: str,
    options: Mapping[str, str],
    partition_col: str,
    splits: int,
) -> DataFrame:
    """Read a JDBC table in ``splits`` partitions, using the schema declared for ``name``.

    ``options`` are Spark JDBC options and must include ``url``; ``dbtable`` defaults to ``name``.
    ``partition_col`` is a numeric, date or timestamp column whose bounds are queried from the
    database.
    """
    options = {"dbtable": name, **options}
    bounds_query = f"(SELECT MIN({partition_col}) AS lo, MAX({partition_col}) AS hi FROM {options['dbtable']}) t"
    lower_bound, upper_bound = (
        spark.read.load(format="jdbc", **{**options, "dbtable": bounds_query})
        .select(F.col("lo").cast("string"), F.col("hi").cast("string"))
        .first()
    )
    if lower_bound is not None:
        options |= {
            "partitionColumn": partition_col,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": str(splits),
        }
    return spark.read.load(format="jdbc", **options).to(
        StructType.fromDDL(TABLE_SCHEMAS[name])
    )
