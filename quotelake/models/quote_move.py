"""Logistic regression predicting the direction of the next best-bid move from book imbalance."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, greatest, least, lit

from quotelake.functions.times import to_calendar_date
from quotelake.functions.values import is_positive
from quotelake.operators.ordered import first_after, with_running_aggregates
from quotelake.schema import INSTRUMENT_COLUMNS, TICKS
from quotelake.workspace import checkpoint

# Round for reproducibility: sums across partitions differ in their low bits from run to run.
_ROUNDING_DIGITS = 6
# Clip probabilities away from 0 and 1, even when the training data is perfectly separable.
_MIN_PROBABILITY = 1e-12


def examples(ticks: DataFrame) -> DataFrame:
    """Build examples from ticks whose best bid changes on the next tick of the same UTC day.

    ``went_up`` is the label. ``imbalance`` ranges from -1 (all ask size) to 1 (all bid size).
    """
    quotes = ticks.filter(
        is_positive("bid_price_1", "bid_volume_1", "ask_volume_1")
    ).select(
        *TICKS.key,
        to_calendar_date("datetime").alias("utc_day"),
        "bid_price_1",
        expr(
            "(bid_volume_1 - ask_volume_1) / (bid_volume_1 + ask_volume_1) AS imbalance"
        ),
    )
    partition_cols = [*INSTRUMENT_COLUMNS, "utc_day"]
    return (
        with_running_aggregates(
            quotes, partition_cols, ["datetime"], next_bid=first_after("bid_price_1")
        )
        .filter("next_bid != bid_price_1")
        .selectExpr(*TICKS.key, "imbalance", "next_bid > bid_price_1 AS went_up")
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood logistic model and return one row with ``intercept`` and ``slope``.

    Sizes are whole lots, so duplicate examples are common and are aggregated into sample weights.
    If either class is missing from the training data, the model always predicts 0.5.
    """
    counts = checkpoint(training.groupBy("imbalance", "went_up").count())
    intercept = slope = 0.0
    if counts.agg(F.min("went_up") < F.max("went_up")).first()[0]:
        weighted = counts.select(
            array_to_vector(array("imbalance")).alias("features"),
            col("went_up").cast("double").alias("label"),
            "count",
        )
        model = LogisticRegression(weightCol="count").fit(weighted)
        intercept = model.intercept
        slope = float(model.coefficients[0])
    return counts.agg(
        F.sum("count").alias("examples"),
        F.round(lit(intercept), _ROUNDING_DIGITS).alias("intercept"),
        F.round(lit(slope), _ROUNDING_DIGITS).alias("slope"),
    )


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``probability_up``, strictly between 0 and 1, based on the ``imbalance`` column."""
    params = model.first()
    probability = 1 / (1 + exp(-params.intercept - params.slope * col("imbalance")))
    lower = lit(_MIN_PROBABILITY)
    upper = lit(1 - _MIN_PROBABILITY)
    return df.withColumn("probability_up", greatest(lower, least(upper, probability)))


def log_loss(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``examples`` and their mean ``log_loss``."""
    return predictions.selectExpr(
        "count(*) AS examples",
        "avg(-ln(if(went_up, probability_up, 1 - probability_up))) AS log_loss",
    )
