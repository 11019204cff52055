"""Clustering of instruments into liquidity classes by activity, spread and top-of-book size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    posexplode,
    stddev_pop,
    struct,
)

from quotelake.functions.values import is_positive
from quotelake.operators.quotes import BEST_QUOTE
from quotelake.schema import INSTRUMENT_COLUMNS
from quotelake.workspace import checkpoint

FEATURES = ["quote_count", "mean_spread", "mean_size"]

_SEEDS = range(20)
_MIN_PARTITIONS = 4
_POINTS_PER_PARTITION = 100_000
# A log-scale standard deviation below this is floating-point noise in a constant feature.
_EPSILON = 1e-12


def build_liquidity_profiles(ticks: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per instrument from two-sided quotes with a positive spread."""
    return (
        ticks.filter(is_positive(*BEST_QUOTE))
        .filter("ask_price_1 > bid_price_1")
        .groupBy(INSTRUMENT_COLUMNS)
        .agg(
            expr("count(*) AS quote_count"),
            expr("avg((ask_price_1 - bid_price_1) / bid_price_1) AS mean_spread"),
            expr("avg(bid_volume_1 + ask_volume_1) AS mean_size"),
        )
    )


def fit(instruments: DataFrame, classes: int = 4) -> DataFrame:
    """Run k-means on the log-transformed, standardised output of ``build_liquidity_profiles``.

    The input is scanned several times. The model has one row per class: its ``cluster_id``
    (numbered from 1 by increasing activity), its ``centre``, and the ``mean`` and ``deviation``
    used to scale each feature. No class is empty, so there are fewer than ``classes`` only if
    there are fewer distinct profiles.
    """
    stats = instruments.agg(
        count("*").alias("instruments"),
        array(*(avg(log(name)) for name in FEATURES)).alias("mean"),
        array(*(stddev_pop(log(name)) for name in FEATURES)).alias("deviation"),
    ).first()
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    num_partitions = max(_MIN_PARTITIONS, stats.instruments // _POINTS_PER_PARTITION)
    repartitioned = instruments.repartition(
        num_partitions, *INSTRUMENT_COLUMNS
    ).sortWithinPartitions(INSTRUMENT_COLUMNS)
    points = checkpoint(
        repartitioned.select(array(*_standardise_features(stats)).alias("point"))
    )
    centroids = _fit_centroids(points, points.distinct().limit(classes).count())
    return (
        instruments.sparkSession.range(0, 1, numPartitions=1)
        .select(
            posexplode(lit(centroids).cast("array<array<double>>")).alias(
                "index", "centre"
            )
        )
        .select(
            (col("index") + 1).alias("cluster_id"),
            "centre",
            *(
                lit(stats[n]).cast("array<double>").alias(n)
                for n in ("mean", "deviation")
            ),
        )
    )


def classify(instruments: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid to each liquidity profile."""
    clusters = model.collect()
    if not clusters:
        return instruments.withColumn("cluster_id", lit(None).cast("int"))
    features = _standardise_features(clusters[0])
    candidates = (
        struct(
            sum(
                (value - coord) ** 2 for value, coord in zip(features, cluster.centre)
            ).alias("away"),
            lit(cluster.cluster_id).alias("cluster_id"),
        )
        for cluster in clusters
    )
    return instruments.withColumn(
        "cluster_id", array_min(array(*candidates)).cluster_id
    )


def _standardise_features(stats: Row) -> list[Column]:
    return [
        (log(name) - mean) / stddev if (stddev or 0) > _EPSILON else lit(0.0)
        for name, mean, stddev in zip(
            FEATURES, stats.mean, stats.deviation, strict=True
        )
    ]


def _fit_centroids(points: DataFrame, classes: int) -> list[list[float]]:
    """Return ``classes`` sorted centroids, retrying with a new seed if any cluster is empty."""
    if classes < 2:
        return [[0.0] * len(FEATURES)] * classes
    vectors = points.select(array_to_vector("point").alias("features"))
    for seed in _SEEDS:
        model = KMeans(k=classes, seed=seed, initSteps=classes, maxIter=300).fit(
            vectors
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == classes:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"no start out of {len(_SEEDS)} gave {classes} classes that are not empty"
    )
