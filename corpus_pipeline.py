"""Build training shards: filter toxicity, deduplicate, decontaminate, mix sources and shard.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. Stages
preserve the input columns regardless of their names; the last stage adds ``shard``. Null and empty
texts pass every filter and are sampled exactly once. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from quotelake.llm import jobs
from quotelake.llm.jaccard import drop_near_duplicates
from quotelake.llm.mixing import mix, explode_copies
from quotelake.llm.sharding import assign_shards
from quotelake.llm.words import word_count
from quotelake.workspace import new_folder_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels."""
    return _select_original_rows(
        docs, lambda df: jobs.with_toxicity(df, sf_dir).filter("predicted = 0")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark."""
    is_clean = ~col("contaminated")
    return _select_original_rows(
        docs, lambda df: jobs.with_contamination(df, sf_dir).filter(is_clean)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, with at most three copies per document."""
    weights = jobs.assign_cyclic_weights(docs)
    size = word_count(col("text"))
    return _select_original_rows(
        docs, lambda df: explode_copies(mix(df, weights, size=size, max_copies=3))
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column. Duplicates share a shard, so one can be held out for validation."""
    return assign_shards(docs, jobs.NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    output_dir = new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _select_original_rows(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the original rows selected by ``transform``, even if it overwrites input columns."""
    return transform(docs.withColumn("original", struct("*"))).select("original.*")
