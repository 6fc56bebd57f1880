"""Detection of wash trading rings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_start
from tickloom.operators.graph import connected_components
from tickloom.operators.trades import TIME
from tickloom.schemas import SYMBOL
from tickloom.workspace import checkpoint, materialize_for_join


def reciprocal_links(trades: DataFrame) -> DataFrame:
    """Return user pairs ``low < high`` who bought from each other in the same stock and minute."""
    return (
        trades.dropna(subset=[SYMBOL, TIME])
        .filter("buy_user_id != sell_user_id")
        .groupBy(
            SYMBOL,
            interval_start(TIME),
            F.least("buy_user_id", "sell_user_id").alias("low"),
            F.greatest("buy_user_id", "sell_user_id").alias("high"),
        )
        .agg(
            F.expr("bool_or(buy_user_id < sell_user_id) AS low_bought"),
            F.expr("bool_or(buy_user_id > sell_user_id) AS high_bought"),
        )
        .filter("low_bought AND high_bought")
        .select("low", "high")
        .distinct()
    )


def wash_rings(trades: DataFrame) -> DataFrame:
    """Return each linked user's ring ID, ring size and number of counterparties.

    A ring is a connected component of the reciprocal links, identified by its smallest user ID.
    """
    edges = checkpoint(reciprocal_links(trades))
    degrees = (
        edges.select(F.explode(F.array("low", "high")).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("partner_count"))
    )
    non_root_members = connected_components(edges).selectExpr(
        "high AS user_id", "low AS ring_id"
    )
    ring_sizes = non_root_members.groupBy("ring_id").agg(
        (F.count("*") + 1).alias("ring_size")
    )
    return (
        degrees.join(non_root_members, "user_id", "left")
        .withColumn("ring_id", F.coalesce("ring_id", "user_id"))
        .join(materialize_for_join(ring_sizes), "ring_id")
        .select("user_id", "ring_id", "ring_size", "partner_count")
    )
