"""Test the jobs and the pipeline on the sample dataset, and the pipeline on edge-case rows."""

import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from quotelake.llm import jobs
from quotelake.plans import read_expected_sql
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    prose,
    with_conflicting_columns,
    tokenize,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def table(data_dir: str, name: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM '{data_dir}/{name}.parquet'").fetchall()


@pytest.mark.parametrize("job", [jobs.substring_dedup, jobs.jaccard_components])
def test_job_matches_reference_sql(spark, sample_data, job):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'")
    expected = conn.sql(read_expected_sql(job)).fetchall()
    assert sorted(map(tuple, job(spark, sample_data).collect())) == sorted(expected)


@pytest.mark.parametrize(
    "job, label, folds, fold, accuracy",
    [
        (jobs.toxicity_scores, "toxic", 4, 2, 0.93),
        (jobs.quality_scores, "quality", 5, 0, 0.97),
    ],
)
def test_held_out_accuracy(spark, sample_data, job, label, folds, fold, accuracy):
    labels = dict(table(sample_data, "labels", f"doc_id, {label}"))
    rows = job(spark, sample_data).collect()
    assert len(rows) == len(table(sample_data, "documents", "doc_id"))
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows
    )
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) >= accuracy


def test_recall_on_sample_embeddings(spark, sample_data):
    ids, vectors = map(
        np.array, zip(*table(sample_data, "embeddings", "vec_id, embedding"))
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    top_k_ids = ids[np.argsort(-scores, axis=1)[:, :20]]
    expected = {
        (query, n)
        for query, neighbours in zip(ids, top_k_ids)
        if query % 20 == 0
        for n in neighbours
    }
    actual = {
        (r.query_id, r.vec_id)
        for r in jobs.similar_embeddings(spark, sample_data).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.9 * len(expected)


def test_detects_all_verbatim_benchmark_items(spark, sample_data):
    items = table(sample_data, "benchmark", "item_id, text")
    texts = table(sample_data, "documents", "doc_id, text")
    leaks = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item_text in items
        if item_text in text
    }
    rows = jobs.benchmark_overlaps(spark, sample_data).collect()
    detected = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert leaks and leaks <= detected and len(detected) < 1.2 * len(leaks)


def test_source_mix_follows_cyclic_weights(spark, sample_data):
    texts = table(sample_data, "documents", "doc_id, text")
    rows = jobs.source_mix(spark, sample_data).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(tokenize(text)) for doc_id, text in texts
    }
    weights = {
        source: n % 3 + 1
        for n, source in enumerate(sorted({row.source for row in rows}))
    }
    size_per_weight = sum(row.size for row in rows) / sum(weights.values())
    for source, weight in weights.items():
        group = [row for row in rows if row.source == source]
        assert group[0].target == pytest.approx(size_per_weight * weight)
        assert (
            abs(sum(row.taken for row in group) - size_per_weight * weight)
            <= max(r.size for r in group) / 2
        )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["a", None, "😀", "Z", "￮", "a"]
    sources_df = spark.createDataFrame(zip(names), "source string")
    weights = dict(jobs.assign_cyclic_weights(sources_df).collect())
    assert weights == {"Z": 1, "a": 2, "\uffee": 3, "😀": 1, None: 2}


def write_corpus(spark, data_dir, docs_df, labels: list, items: list) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    items = spark.createDataFrame(items, "item_id long, text string")
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, tmp_path):
    rng = random.Random(10)
    item_text = prose(rng, 30)
    clean = dict(enumerate([*(prose(rng, 60) for _ in range(100)), *BLANK_TEXTS]))
    clean[None] = prose(rng, 60)
    # "Grolk" is a made-up insult.
    toxic = {n: f"grolk {prose(rng, 40)} you grolk" for n in range(200, 230)}
    duplicates = {300: clean[1], 301: f"{clean[2]} more"}
    leaks = {400: f"{prose(rng, 40)} {item_text}"}
    texts = [*(clean | toxic | duplicates | leaks).items(), (3, clean[3])]
    docs_df = spark.createDataFrame(
        [(*row, rng.choice(["a", None])) for row in texts], DOCUMENTS_SCHEMA
    )
    conflicting_cols = (
        "score",
        "predicted",
        "contaminated",
        "size",
        "copies",
        "copy",
        "original",
    )
    docs_df = with_conflicting_columns(docs_df, *conflicting_cols)
    labels = [(n, int(n in toxic)) for n in (*range(80), *range(200, 225))]
    data_dir = write_corpus(spark, tmp_path, docs_df, labels, [(1, item_text)])
    stage_outputs, input_cols = [], docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_cols
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(docs_df.collect())
    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_outputs]
    assert id_counts[0] == Counter([*clean, *duplicates, *leaks, 3])
    assert id_counts[1:3] == [Counter([*clean, *leaks]), Counter(list(clean))]
    assert (
        id_counts[3] == id_counts[4]
        and set(id_counts[3]) < set(clean)
        and max(id_counts[3].values()) <= 3
    )
    source_counts = Counter(
        row.source for row in stage_outputs[3] if tokenize(row.text)
    )
    assert source_counts == {"a": 34, None: 67}
    assert docs_df.columns == [*input_cols, "shard"]
    assert_columns_preserved(stage_outputs[4][0], *conflicting_cols)


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, spark.createDataFrame([], DOCUMENTS_SCHEMA), [], []
    )
    sharded_df = corpus_pipeline.run(spark, data_dir)
    assert (sharded_df.columns, sharded_df.collect()) == (
        ["doc_id", "text", "source", "shard"],
        [],
    )
