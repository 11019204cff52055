"""Jobs that train models on stored history, persist them and use them for scoring.

If a model already exists in ``output``, the job reuses it instead of retraining.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.times import time_literal
from quotelake.models import bar_range, liquidity_classes, quote_move
from quotelake.plans.outputs import (
    load_or_fit_model,
    resolve_output_folder,
    write_version,
)
from quotelake.schema import BARS, TICKS
from quotelake.sources.dataset import Dataset
from quotelake.workspace import checkpoint


def forecast_bar_range(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit the range forecast per interval, write it to ``range_model`` and score held-out bars.

    The range, ``log(high / low)``, is used to size stops and positions. It is modelled as a linear
    function of the previous range and the mean of the previous five. The most recent 20% of each
    series is held out.
    """
    examples = checkpoint(bar_range.examples(Dataset(spark, folder).live(BARS)))
    fit = partial(bar_range.fit, examples.filter("NOT held_out"))
    model = load_or_fit_model(
        spark, resolve_output_folder(spark, output), "range_model", fit
    )
    predictions = bar_range.predict(examples.filter("held_out"), model)
    return predictions.select(*BARS.key, "actual_range", "predicted_range")


def predict_next_quote_move(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_from: datetime = datetime(2024, 11, 1),
) -> DataFrame:
    """Predict the direction of the next bid change.

    Trains on ticks before ``test_from`` (UTC) and scores the rest. The model is saved to
    ``quote_move_model``, and each run writes its held-out log loss as a new version of
    ``quote_move_loss``.
    """
    root = resolve_output_folder(spark, output)
    examples = checkpoint(quote_move.examples(Dataset(spark, folder).live(TICKS)))
    is_held_out = col("datetime") >= time_literal(test_from)
    fit = partial(quote_move.fit, examples.filter(~is_held_out))
    model = load_or_fit_model(spark, root, "quote_move_model", fit)
    predictions = quote_move.predict(examples.filter(is_held_out), model)
    write_version(quote_move.log_loss(predictions), root, "quote_move_loss")
    return predictions.select(*TICKS.key, "went_up", "probability_up")


def cluster_series_by_liquidity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster tick series into four liquidity classes, saving the model to ``liquidity_classes``.

    Series in the same class can share trading cost assumptions. Classes come from k-means on quote
    count, mean spread and mean size, and are numbered in ascending order of activity.
    """
    profiles = checkpoint(
        liquidity_classes.build_liquidity_profiles(Dataset(spark, folder).live(TICKS))
    )
    fit = partial(liquidity_classes.fit, profiles)
    model = load_or_fit_model(
        spark, resolve_output_folder(spark, output), "liquidity_classes", fit
    )
    return liquidity_classes.classify(profiles, model)
