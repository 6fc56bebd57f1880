"""Market-wide analytics based on daily returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.bars import daily_window, with_previous_close
from tickloom.operators.stocks import with_sector
from tickloom.schemas import SYMBOL

# Minimum number of daily returns required to compute a stock's statistics.
MIN_RETURNS = 60


def with_returns(daily: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the previous bar; null unless both closes are positive."""
    return_sql = "double(close_price) / double(previous_close) - 1"
    daily_return = F.expr(
        f"IF(close_price > 0 AND previous_close > 0, {return_sql}, NULL)"
    )
    return with_previous_close(daily).withColumn("daily_return", daily_return)


def sector_performance(daily: DataFrame, stocks: DataFrame) -> DataFrame:
    """Aggregate advancers, decliners, mean return, volume and exact turnover per sector and day."""
    return (
        with_sector(with_returns(daily), stocks)
        .groupBy("sector", "bar_date")
        .agg(
            F.count("*").alias("stock_count"),
            F.expr("count_if(daily_return > 0) AS advancers"),
            F.expr("count_if(daily_return < 0) AS decliners"),
            F.avg("daily_return").alias("mean_return"),
            F.sum("volumes").alias("volumes"),
            F.expr("CAST(sum(close_price * volumes) AS DECIMAL(38,2)) AS turnover"),
        )
    )


def top_movers(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task shuffles only its local top N."""
    # Change in ten-thousandths of a percent, rounded half away from zero without using floats.
    scaled_change_sql = "(abs(close_price - previous_close) * 2000000 + previous_close) DIV (previous_close * 2)"
    change_pct_sql = (
        f"IF(close_price < previous_close, -1, 1) * ({scaled_change_sql}) * 0.0001BD"
    )
    rank_window = Window.partitionBy("bar_date", "direction").orderBy(
        F.abs("change_pct").desc(), SYMBOL
    )
    return (
        with_previous_close(daily)
        .filter("close_price > 0 AND previous_close > 0")
        .withColumn("change_pct", F.expr(change_pct_sql).cast("decimal(18,4)"))
        .filter("change_pct != 0")
        .withColumn("direction", F.expr("IF(change_pct > 0, 'gainer', 'loser')"))
        .select(
            "bar_date",
            "direction",
            F.row_number().over(rank_window).alias("position"),
            SYMBOL,
            "previous_close",
            "close_price",
            "change_pct",
        )
        .filter(F.col("position") <= top_n)
    )


def risk_profile(
    daily: DataFrame, stocks: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each listed stock's volatility, maximum drawdown and beta against its sector mean."""
    returns = with_sector(
        with_returns(daily).withColumn(
            "peak", F.max("close_price").over(daily_window())
        ),
        stocks,
    )
    sector_returns = returns.groupBy("sector", "bar_date").agg(
        F.avg("daily_return").alias("sector_return")
    )
    paired_return_sql = "IF(daily_return IS NULL, NULL, sector_return)"
    beta_sql = f"IF(var_samp({paired_return_sql}) >= 1e-18, regr_slope(daily_return, sector_return), NULL)"
    drawdown_sql = "IF(close_price > 0, 1 - double(close_price) / double(peak), NULL)"
    return (
        returns.join(sector_returns, ["sector", "bar_date"])
        .groupBy(SYMBOL, "sector")
        .agg(
            F.count("daily_return").alias("return_count"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.max(F.expr(drawdown_sql)).alias("max_drawdown"),
            F.expr(beta_sql).alias("sector_beta"),
        )
        .filter(F.col("return_count") >= min_returns)
    )


def trading_profile(daily: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute each stock's volatility and the logarithm (``log1p``) of its mean volume."""
    return (
        with_returns(daily)
        .groupBy(SYMBOL)
        .agg(
            F.count("daily_return").alias("return_count"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.expr("log1p(avg(greatest(volumes, 0))) AS log_volume"),
        )
        .filter(F.col("return_count") >= min_returns)
        .drop("return_count")
    )
