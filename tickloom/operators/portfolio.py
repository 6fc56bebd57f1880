"""User holdings, account valuations and realized gains derived from trades."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import market_date
from tickloom.operators.series import Series
from tickloom.operators.trades import PRICE, QUANTITY, TIME, filter_settled_trades
from tickloom.schemas import SYMBOL
from tickloom.workspace import checkpoint, materialize_for_join

_POSITION_KEYS = ["user_id", SYMBOL]

# Reduces a chunk of trades to two linear functions of its opening mean price: the closing mean
# price is ``keeps * opening + adds``, and the realized gain is ``proceeds - costs * opening``.
_COMPOSE_STEPS_SQL = """inline(array(aggregate(
    steps,
    named_struct('keeps', 1D, 'adds', 0D, 'costs', 0D, 'proceeds', 0D),
    (run, step) -> named_struct(
        'keeps', run.keeps * step.keeps,
        'adds', run.adds * step.keeps + step.adds,
        'costs', run.costs + step.closed * run.keeps,
        'proceeds', run.proceeds + step.closed * (step.price - run.adds)))))"""


def holdings(trades: DataFrame) -> DataFrame:
    """Compute shares bought, sold and held, mean buy price and cash flow per user and stock."""
    return _holdings(filter_settled_trades(trades))


def _holdings(trades: DataFrame) -> DataFrame:
    unpivot_sql = f"stack(2, buy_user_id, {QUANTITY}, 0L, sell_user_id, 0L, {QUANTITY})"
    return (
        trades.selectExpr(
            SYMBOL, PRICE, f"{unpivot_sql} AS (user_id, shares_in, shares_out)"
        )
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", SYMBOL)
        .agg(
            F.sum("shares_in").alias("bought"),
            F.sum("shares_out").alias("sold"),
            F.expr("sum(shares_in) - sum(shares_out) AS quantity"),
            F.expr(
                f"try_divide(sum(shares_in * {PRICE}), sum(shares_in)) AS mean_price"
            ),
            F.expr(f"sum((shares_out - shares_in) * {PRICE}) AS cash_flow"),
        )
    )


def valuations(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute each account's cash, market value at the last traded prices, and total equity."""
    trades = checkpoint(
        filter_settled_trades(trades).drop("trade_id", "buy_order_id", "sell_order_id")
    )
    last_price = F.max_by(PRICE, F.struct(TIME, "seq")).alias("last_price")
    last_prices = materialize_for_join(trades.groupBy(SYMBOL).agg(last_price))
    positions = (
        _holdings(trades)
        .join(last_prices, SYMBOL)
        .groupBy(F.col("user_id").alias("holder"))
        .agg(
            F.sum("cash_flow").alias("cash_flow"),
            F.expr("sum(quantity * last_price) AS market_value"),
            F.expr("count_if(quantity != 0) AS position_count"),
        )
    )
    return (
        accounts.selectExpr("user_id", "balance", "string(user_id) AS holder")
        .join(positions, "holder", "left")
        .fillna(0)
        .selectExpr(
            "user_id",
            "balance + cash_flow AS cash",
            "market_value",
            "balance + cash_flow + market_value AS equity",
            "position_count",
        )
    )


def realized_gains(trades: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Compute position, mean price, closed shares and realized gain per user, stock and market day.

    Uses the average cost method. Trades that increase a long or short position update its mean
    price. Trades that reduce it realize the difference from that price. A trade that reverses the
    position does both; self-trades are ignored. Chunks of up to ``chunk_size`` trades are
    aggregated in parallel, so only the chunk summaries are scanned sequentially.
    """
    unpivot_sql = f"stack(2, buy_user_id, {QUANTITY}, sell_user_id, -{QUANTITY}) AS (user_id, shares)"
    legs = checkpoint(
        filter_settled_trades(trades)
        .filter("NOT buy_user_id <=> sell_user_id")
        .selectExpr("seq", SYMBOL, TIME, f"{PRICE} AS price", unpivot_sql)
        .filter("user_id IS NOT NULL")
    )
    series = Series.of(legs, _POSITION_KEYS, [TIME, "seq"])
    # Closed shares have the sign of the position that they reduce.
    closed_shares_sql = (
        "least(greatest(-shares, least(before, 0)), greatest(before, 0))"
    )
    step_sql = """struct(number, price, closed,
        coalesce(try_divide(before - closed, quantity), 0) AS keeps,
        coalesce(try_divide(shares + closed, quantity), 0) * price AS adds)"""
    chunks = (
        series.running(quantity=(F.sum, "shares"), number=(F.sum, F.lit(1)))
        .rows.withColumn("before", F.col("quantity") - F.col("shares"))
        .withColumn("closed", F.expr(closed_shares_sql))
        .withColumns(
            {
                "market_date": market_date(TIME),
                "run": F.expr(f"number DIV {chunk_size}"),
            }
        )
        .groupBy(*_POSITION_KEYS, "market_date", "run")
        .agg(
            F.min("number").alias("number"),
            F.max_by("quantity", "number").alias("quantity"),
            F.sum(F.abs("closed")).alias("closed"),
            F.sort_array(F.collect_list(F.expr(step_sql))).alias("steps"),
        )
        .selectExpr("* EXCEPT (steps, run)", _COMPOSE_STEPS_SQL)
    )
    return (
        chunks.repartition(*_POSITION_KEYS)
        .sortWithinPartitions(*_POSITION_KEYS, "number")
        .mapInArrow(
            _with_opening_mean, f"{chunks.schema.toNullable().toDDL()}, opening DOUBLE"
        )
        .groupBy(*_POSITION_KEYS, "market_date")
        .agg(
            F.max_by("quantity", "number").alias("quantity"),
            F.expr(
                "max_by(IF(quantity = 0, NULL, keeps * opening + adds), number) AS mean_price"
            ),
            F.sum("closed").alias("closed_quantity"),
            F.expr("sum(proceeds - costs * opening) AS realized_gain"),
        )
    )


def _with_opening_mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each chunk's opening mean price.

    A position's first chunk does not depend on this value, so it needs no reset between positions.
    """
    mean_price = 0.0
    for batch in batches:
        opening_means = []
        for scale, offset in zip(
            batch["keeps"].to_numpy(), batch["adds"].to_numpy(), strict=True
        ):
            opening_means.append(mean_price)
            mean_price = scale * mean_price + offset
        yield batch.append_column("opening", pa.array(opening_means, pa.float64()))
