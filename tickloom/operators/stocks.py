"""Sector lookup and search over listed stocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import Series
from tickloom.schemas import SYMBOL


def with_sector(
    df: DataFrame, stocks: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add a ``sector`` column. Unlisted symbols are dropped, or get a null if ``keep_unlisted``.

    There is no broadcast hint: Spark broadcasts the stocks table while it is below the size
    threshold, and otherwise uses a shuffle join and splits the skewed partitions.
    """
    sectors = stocks.select(SYMBOL, F.col("major").alias("sector"))
    return df.join(sectors, SYMBOL, "left" if keep_unlisted else "inner")


def stock_list(stocks: DataFrame) -> DataFrame:
    """Return every stock's symbol and name, sorted by name."""
    return stocks.orderBy("stock_name", "stock_id").select(SYMBOL, "stock_name")


def search(
    stocks: DataFrame, texts: Sequence[str], max_suggestions: int = 10
) -> DataFrame:
    """Find the stocks whose symbol or name contains each search text, ignoring case.

    Matches are ranked by name and the first ``max_suggestions`` are flagged as ``suggested``. An
    empty string matches every stock.
    """
    search_text = F.lower("search_text")
    matches = (
        stocks.select("stock_id", SYMBOL, "stock_name")
        .withColumn("search_text", F.explode(F.lit(list(dict.fromkeys(texts)))))
        .filter(
            F.lower(SYMBOL).contains(search_text)
            | F.lower("stock_name").contains(search_text)
        )
    )
    ranked = Series.of(matches, ["search_text"], ["stock_name", "stock_id"]).numbered(
        "position"
    )
    is_suggested = (F.col("position") <= max_suggestions).alias("suggested")
    return ranked.rows.select(
        "search_text", SYMBOL, "stock_name", "position", is_suggested
    )
