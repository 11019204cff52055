"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), with built-in functions.

Among all rates at which documents could be taken so that each source yields its target of tokens,
the closest to "each once" in relative entropy is ``min(max_copies, exp(tilt * size))``, with one
tilt per source. The tilts minimise the convex dual, which Newton's method solves on the histogram
of sizes. Rates are then rounded to whole copies so that every source stays on its target.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quotelake.llm.frames import (
    left_join_lookup,
    checkpoint_and_cleanup,
    broadcast_if_small,
    make_temp_column_name,
)

_TOLERANCE = 1e-7
_STEPS_PER_JOB = 5
_MAX_JOBS = 20
# A tilt that takes every document as often as allowed, or, negated, never.
_MAX_TILT = 1000.0
_PRIORITY_BINS = 4096


def mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | str = "size",
    source: str = "source",
    doc_id: str = "doc_id",
    budget: float = 1.0,
    max_copies: int = 3,
    keep_lengths: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, ``rate`` and whole ``copies``.

    ``weights`` has two columns, a source and its weight. The sources share ``budget`` times all
    sizes by weight. None gets more than ``max_copies`` times its own size; the excess goes to the
    others. A source's copies miss its target by at most half a document.

    Relative entropy is counted per document, so long documents carry most of the change. With
    ``keep_lengths`` it is counted per token, which gives all documents of a source the same rate.

    Null is a source like any other. One without a positive weight is not taken, and weights given
    twice add up. A null or negative size is 0, and such a row stays once. The draws depend on id,
    size and ``seed`` alone, so reruns agree, and rows equal in those, null ids included, are
    rounded together as one document. No rows give no rows.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative and max_copies must be at least 1"
        )
    size = col(size) if isinstance(size, str) else size
    docs = docs.withColumn("size", greatest(size.cast("long"), lit(0)))
    draw = (shiftrightunsigned(xxhash64(doc_id, "size", lit(seed)), 12) + 0.5) / 2.0**52
    sized = checkpoint_and_cleanup(
        docs.select(col(source).alias("source"), "size", draw.alias("draw"))
    )
    lever = lit(1.0) if keep_lengths else col("size").cast("double")

    def rate_at(tilt: Column) -> Column:
        tilted = least(exp(tilt * lever), lit(float(max_copies)))
        return when(col("size") > 0, tilted).otherwise(1.0)

    histogram = checkpoint_and_cleanup(
        sized.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    targets = broadcast_if_small(
        _allocate_token_targets(histogram, weights, budget, max_copies)
    )
    cells = left_join_lookup(histogram, targets, source=col("source")).withColumn(
        "lever", lever
    )
    tilts = broadcast_if_small(_solve_dual(cells, rate_at(col("tilt")), max_copies))
    rated = left_join_lookup(sized, tilts, source=col("source")).withColumn(
        "rate", rate_at(col("tilt"))
    )
    plans = left_join_lookup(
        checkpoint_and_cleanup(tilts),
        broadcast_if_small(_find_priority_cutoffs(rated)),
        source=col("source"),
    )

    plan = make_temp_column_name("plan")
    plans = plans.select(
        "source", struct("source_size", "target", "tilt", "cutoff").alias(plan)
    )
    own = col(plan)
    planned = left_join_lookup(
        docs, broadcast_if_small(plans), source=col(source)
    ).withColumns(
        {
            "source_size": own.source_size,
            "target": own.target,
            "rate": rate_at(own.tilt),
        }
    )
    rounded_up = coalesce(_pareto_priority(col("rate"), draw) < own.cutoff, lit(False))
    copies = floor("rate").cast("int") + rounded_up.cast("int")
    return planned.withColumn("copies", copies).drop(plan)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, numbered from 0 in ``copy``."""
    taken = mixed.filter(col("copies") > 0)
    return taken.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _allocate_token_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Raise the tokens per unit of weight until the sources below their caps take up the rest."""
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    given = weights.toDF("source", "weight").select("source", weight.alias("weight"))
    sources = checkpoint_and_cleanup(
        histogram.unionByName(given, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("tokens").alias("source_size"), F.sum("weight").alias("weight"))
        .fillna(0, ["source_size", "weight"])
    )
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        full = level * col("weight") >= cap
        rest = F.sum("source_size") * float(budget) - F.sum(
            when(full, cap).otherwise(0.0)
        )
        [raised] = sources.agg(
            try_divide(rest, F.sum(when(~full, col("weight"))))
        ).first()
        if raised is None or raised <= level * (1 + 1e-12):
            target = least(level * col("weight"), cap)
            return sources.select("source", "source_size", target.alias("target"))
        level = raised


def _solve_dual(cells: DataFrame, rate: Column, max_copies: int) -> DataFrame:
    """The tilt of each source, from a row for each of its distinct sizes.

    A source's tokens less its target are the gradient of its dual. Newton steps are taken on their
    logarithm, which is nearly linear in the tilt, and kept inside a bracket around the root.
    """
    source = Window.partitionBy("source")
    tilt, low, high, target = map(col, ("tilt", "low", "high", "target"))
    ratio = try_divide(target, "source_size")
    start = when(target == 0, -_MAX_TILT).when(
        ratio >= max_copies * (1 - 1e-12), _MAX_TILT
    )
    cells = cells.withColumns(
        {
            "tilt": coalesce(start, lit(0.0)),
            "low": least(log(ratio), lit(0.0)) - 1,
            "high": lit(math.log(max_copies)),
        }
    )
    taken = col("tokens") * rate
    error = coalesce(log(try_divide("taken", target)), when(target > 0, -1.0), lit(0.0))
    solved = F.abs(error) < _TOLERANCE
    newton = tilt - try_divide(error * col("taken"), "curvature")
    step = when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            curvature = F.sum(when(rate < max_copies, taken * col("lever"))).over(
                source
            )
            cells = cells.withColumns(
                {"taken": F.sum(taken).over(source), "curvature": curvature}
            )
            cells = cells.withColumns(
                {
                    "low": when(error < 0, tilt).otherwise(low),
                    "high": when(error > 0, tilt).otherwise(high),
                }
            ).withColumn("tilt", when(solved, tilt).otherwise(step))
        cells = checkpoint_and_cleanup(cells)
        if not cells.filter(~solved).count():
            return cells.select("source", "source_size", "target", "tilt").distinct()
    raise RuntimeError("the tilts did not converge")


def _pareto_priority(rate: Column, draw: Column) -> Column:
    """Pareto order sampling: the larger the fraction of a rate, the likelier a place near 0."""
    fraction = rate - floor(rate)
    against = draw * (1 - fraction)
    in_favour = fraction * (1 - draw)
    return when(fraction > 0, against / (against + in_favour))


def _find_priority_cutoffs(rated: DataFrame) -> DataFrame:
    """For each source, the priority below which rounding up comes closest to its target.

    A histogram of priorities finds the bin in which the target is reached. Only the documents of
    that bin are put in order, so no task sorts a whole source.
    """
    size, priority = col("size"), col("priority")
    rated = rated.withColumn("priority", _pareto_priority(col("rate"), col("draw")))
    rated = rated.withColumn("bin", floor(priority * _PRIORITY_BINS))
    bins = rated.groupBy("source", "target", "bin").agg(
        F.sum(floor("rate") * size).alias("certain"),
        F.sum(when(priority.isNotNull(), size)).alias("size"),
    )
    source = Window.partitionBy("source")
    missing = greatest(col("target") - F.sum("certain").over(source), lit(0.0))
    left = missing - (F.sum(size).over(source.orderBy("bin")) - size)
    last = (
        bins.withColumn("left", left)
        .filter(col("left") >= 0)
        .groupBy("source")
        .agg(F.max("bin").alias("last_bin"), F.min("left").alias("left"))
    )
    close = left_join_lookup(rated, broadcast_if_small(last), source=col("source"))
    close = close.filter(col("bin") == col("last_bin"))
    close = close.groupBy("source", "bin", "left", "priority").agg(
        F.sum(size).alias("size")
    )
    too_far = F.sum(size).over(source.orderBy("priority")) - size / 2 > col("left")
    cutoff = when(too_far, priority).otherwise((col("bin") + 1) / _PRIORITY_BINS)
    return (
        close.withColumn("cutoff", cutoff)
        .groupBy("source")
        .agg(F.min("cutoff").alias("cutoff"))
    )
