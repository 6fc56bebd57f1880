"""Min-max scaling per series. A scaler is the pair of columns ``scale_min`` and ``scale_max``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.closes import LOOKBACK, SERIES_KEYS, lookback_windows


def fit_scalers(closes: DataFrame) -> DataFrame:
    """Compute the minimum and maximum close of each series."""
    return closes.groupBy(*SERIES_KEYS).agg(
        F.min("close").alias("scale_min"), F.max("close").alias("scale_max")
    )


def scale_span() -> Column:
    """Return the scaler's price range, or 1 for a constant series so that it scales to 0."""
    return F.expr("IF(scale_max > scale_min, scale_max - scale_min, 1)")


def scale(price: Column) -> Column:
    """Min-max scale a price using the row's scaler."""
    return (price - F.col("scale_min")) / scale_span()


def unscale(value: Column) -> Column:
    """Convert a scaled value back to a price using the row's scaler."""
    return value * scale_span() + F.col("scale_min")


def scaled_windows(closes: DataFrame, window_size: int = LOOKBACK) -> DataFrame:
    """Return each close with its ``scaled`` value and the ``window`` of preceding scaled closes."""
    scaled = closes.join(fit_scalers(closes), SERIES_KEYS).withColumn(
        "scaled", scale(F.col("close"))
    )
    return lookback_windows(scaled, "scaled", window_size)
