"""Market-wide logistic regression model that predicts whether a stock's next close rises."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.closes import LOOKBACK
from tickloom.operators.bars import daily_window
from tickloom.operators.market import with_returns
from tickloom.schemas import SYMBOL
from tickloom.workspace import checkpoint

# Returns are clipped to this magnitude because larger ones are mostly unadjusted stock splits.
_MAX_RETURN = 0.1


def build_trend_examples(
    daily_bars: DataFrame, min_history: int = LOOKBACK
) -> DataFrame:
    """Build ``features`` and the ``rose`` label for bars with enough history, a return and a next bar.

    Features have no look-ahead. They are the latest return, raw and volatility-normalised, weekly
    and monthly momentum, and the fraction of recent bars with an unchanged close.
    """
    window_spec = daily_window()

    def rolling_mean(value: Column, days: int) -> Column:
        return F.avg(value).over(window_spec.rowsBetween(1 - days, 0))

    clipped_return = F.col("move")
    clip_expr = (
        f"least(greatest(coalesce(daily_return, 0), -{_MAX_RETURN}D), {_MAX_RETURN}D)"
    )
    features = F.array(
        clipped_return,
        F.tanh(clipped_return / (rolling_mean(F.abs(clipped_return), 20) * 2 + 1e-9)),
        rolling_mean(clipped_return, 5),
        rolling_mean(clipped_return, 20),
        rolling_mean((clipped_return == 0).cast("double"), 20),
    )
    return (
        with_returns(daily_bars)
        .withColumn("move", F.expr(clip_expr))
        .select(
            SYMBOL,
            "bar_date",
            "daily_return",
            F.row_number().over(window_spec).alias("bar_no"),
            F.lead("bar_date").over(window_spec).alias("next_date"),
            (F.lead("close_price").over(window_spec) > F.col("close_price")).alias(
                "rose"
            ),
            array_to_vector(features).alias("features"),
        )
        .filter(
            f"bar_no > {min_history} AND daily_return IS NOT NULL AND next_date IS NOT NULL"
        )
        .drop("daily_return", "bar_no")
    )


def train_trend_model(examples: DataFrame, model_path: str) -> bool:
    """Fit the model and save it to a new directory. Return False if either class is missing."""
    if not examples.agg(F.min("rose") != F.max("rose")).first()[0]:
        return False
    labelled = examples.select("features", F.col("rose").cast("double").alias("label"))
    LogisticRegression(regParam=0.001).fit(labelled).save(model_path)
    return True


def score_trends(examples: DataFrame, model_path: str) -> DataFrame:
    """Score the examples with the saved model, adding ``rise_probability``."""
    scored = LogisticRegressionModel.load(model_path).transform(examples)
    # Round away floating-point noise in the fit caused by nondeterministic task completion order.
    probability = F.round(vector_to_array(F.col("probability"))[1], 8)
    return scored.select(*examples.columns, probability.alias("rise_probability"))


def classify_trends(daily_bars: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on outcomes known before ``cutoff`` and score the examples from that date on."""
    examples = checkpoint(build_trend_examples(daily_bars))
    test_df = examples.filter(F.col("bar_date") >= cutoff)
    if train_trend_model(examples.filter(F.col("next_date") < cutoff), model_path):
        scored = score_trends(test_df, model_path)
    else:
        scored = test_df.withColumn("rise_probability", F.lit(0.5))
    return scored.select(SYMBOL, "bar_date", "rose", "rise_probability")
