"""Jobs that run the corpus operators with production settings, given a session and dataset folder.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages``. The ``.sql`` files next to this module are DuckDB reference queries used by the tests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, inline, isnull, lit, sha2, struct

from quotelake.llm.decontamination import find_contamination
from quotelake.llm.frames import checkpoint_and_cleanup
from quotelake.llm.jaccard import jaccard_join
from quotelake.llm.mixing import mix
from quotelake.llm.neighbours import find_nearest_neighbours
from quotelake.llm.quality import QualityModel
from quotelake.llm.sharding import assign_shards
from quotelake.llm.substrings import remove_duplicate_substrings
from quotelake.llm.token_counts import UnigramModel, count_tokens
from quotelake.llm.toxicity import ToxicityModel
from quotelake.llm.url_filter import (
    extract_declared_links,
    filter_urls,
    infer_canonical_links,
)
from quotelake.llm.words import normalise_whitespace, word_count
from quotelake.operators.ordered import with_global_row_number

NUM_SHARDS = 64
TOKENIZER_FILE = "piece_bpe_32k.model"
# Each rule is (verdict, host, path prefix).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    flagged = with_contamination(read_table(spark, folder, "documents"), folder)
    num_matched_tokens = F.size("matched_tokens").alias("n_matched_tokens")
    return flagged.select("doc_id", "contaminated", num_matched_tokens, "item_ids")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(read_table(spark, folder, "documents"), NUM_SHARDS).select(
        "doc_id", "shard"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's tokens, by default with a model file in ``$TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    model = UnigramModel.load(tokenizer)
    return count_tokens(read_table(spark, folder, "documents"), model).select(
        "doc_id", "n_tokens"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document and hash the remaining text."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), min_words=50
    )
    digest = sha2(normalise_whitespace(col("kept_text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard_join(
        read_table(spark, folder, "documents"), threshold=0.75, shingle_words=5
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out 25% of the labels for evaluation."""
    scored = with_toxicity(read_table(spark, folder, "documents"), folder)
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality, holding out 20% of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    is_holdout = _is_in_fold(0, of=5)
    train_labels = (
        read_table(spark, folder, "labels")
        .filter(~is_holdout)
        .select("doc_id", "quality")
    )
    scored = QualityModel.fit(docs, train_labels).score(docs, threshold=0.3)
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    size = word_count(col("text")).alias("size")
    doc_sizes = checkpoint_and_cleanup(
        read_table(spark, folder, "documents").select("doc_id", "source", size)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed = mix(doc_sizes, assign_cyclic_weights(doc_sizes), max_copies=3)
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES`` and its declared and inferred aliases."""
    pages = read_table(spark, folder, "pages")
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    verdicts = filter_urls(
        pages, rules, extract_declared_links(pages).union(infer_canonical_links(pages))
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def with_contamination(docs: DataFrame, folder: str) -> DataFrame:
    """Check ``docs`` for contamination against the dataset's benchmark table."""
    benchmark_items = read_table(docs.sparkSession, folder, "benchmark").select(
        "item_id", "text"
    )
    return find_contamination(docs, benchmark_items)


def with_toxicity(docs: DataFrame, folder: str) -> DataFrame:
    """Score ``docs`` with a toxicity model fitted on the dataset's training labels."""
    train_labels = read_table(docs.sparkSession, folder, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return ToxicityModel.fit(docs, train_labels.select("doc_id", "toxic")).score(
        docs, threshold=0.3
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to sources in code point order, with nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    numbered = with_global_row_number(sources, ["unnamed", "source"])
    return numbered.select("source", ((col("position") - 1) % 3 + 1).alias("weight"))


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(2, of=4)


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
