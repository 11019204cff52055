import math
import random
from collections import Counter, defaultdict

import pytest

from quotelake.llm.mixing import mix, explode_copies
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def group_by_source(rows: list) -> dict[str | None, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(9)
    sources = (
        ["hot"] * 3000
        + ["mid"] * 700
        + [None] * 900
        + ["rare"] * 20
        + ["unwanted"] * 30
    )
    rows = [(*row, math.ceil(rng.lognormvariate(4, 1.2))) for row in enumerate(sources)]
    rows += [
        rows[0],
        (None, "hot", 5),
        (None, "hot", 5),
        (-1, "mid", None),
        (-2, "blank", 0),
    ]
    weights = [
        ("hot", 1.0),
        ("mid", 1.0),
        ("mid", 2.0),
        (None, 3.0),
        ("rare", 2.0),
        ("blank", 1.0),
    ]
    weights += [("absent", 5.0), ("unwanted", None)]
    return spark.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA), spark.createDataFrame(
        weights, WEIGHTS_SCHEMA
    )


@pytest.fixture(scope="module")
def mixed(skewed) -> list:
    docs_df, weights_df = skewed
    return mix(
        with_conflicting_columns(docs_df, "rate", "tilt", "draw", "cutoff"), weights_df
    ).collect()


def test_capped_source_shortfall_is_redistributed_by_weight(mixed):
    groups = group_by_source(mixed)
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    size_per_weight = (sum(sizes.values()) - 3 * sizes["rare"]) / 7
    targets = {
        "hot": size_per_weight,
        "mid": 3 * size_per_weight,
        None: 3 * size_per_weight,
        "rare": 3 * sizes["rare"],
    }
    for source, rows in groups.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets.get(source, 0))
    assert_columns_preserved(mixed[0], "tilt", "draw", "cutoff")


def test_sampling_rates_meet_constraints_and_are_exponential_in_size(mixed):
    for rows in group_by_source(mixed).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-6
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copy_counts_are_rounded_rates_and_meet_targets(mixed):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in mixed
    )
    assert {row.copies for row in mixed if not row.size} == {1}
    for rows in group_by_source(mixed).values():
        tolerance = max((row.size for row in rows if row.rate % 1), default=0) / 2
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= tolerance
        )
    for bin_start in (0.0, 0.25, 0.5, 0.75):
        bin_rows = [
            row for row in mixed if bin_start < row.rate % 1 <= bin_start + 0.25
        ]
        assert abs(sum(row.copies - row.rate for row in bin_rows)) < 0.06 * len(
            bin_rows
        )


def test_mix_is_deterministic_after_repartition(skewed, mixed):
    docs_df, weights_df = skewed
    actual = (
        explode_copies(mix(docs_df.repartition(7), weights_df))
        .select("doc_id", "copy")
        .collect()
    )
    expected = [
        (row.doc_id, copy_index) for row in mixed for copy_index in range(row.copies)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_newton_converges_for_extreme_sizes_and_targets(spark):
    rng, rows, weights = random.Random(1), [], []
    for source in map(str, range(60)):
        sizes = rng.choices([1, 2, 300, 10**7], k=rng.choice([1, 2, 40]))
        rows += [(len(rows) + n, source, size) for n, size in enumerate(sizes)]
        weights.append((source, sum(sizes) * rng.choice([1e-9, 0.5, 1.0, 2.999, 9.0])))
    mixed_df = mix(
        spark.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA),
        spark.createDataFrame(weights, WEIGHTS_SCHEMA),
    )
    for group in group_by_source(mixed_df.collect()).values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target, rel=1e-6
        )


def test_keep_lengths_uses_uniform_rate_per_source(skewed):
    rows = mix(*skewed, keep_lengths=True, budget=0.5).filter("size > 0").collect()
    assert all(row.rate == pytest.approx(row.target / row.source_size) for row in rows)
    assert sum(r.rate * r.size for r in rows) == pytest.approx(
        sum(r.size for r in rows) / 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix(
            spark.createDataFrame([], SIZED_DOCUMENTS_SCHEMA),
            spark.createDataFrame([], WEIGHTS_SCHEMA),
        ).collect()
        == []
    )
