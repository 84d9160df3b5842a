"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Each stage processes
the full output of the previous one, and all but the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillflow.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from tillflow.llm.batches import to_utf8_bytes
from tillflow.llm.odd_sketches import SimilarityConfig
from tillflow.llm.queries import (
    MIXTURE_CONFIG,
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    train_lexicon,
    read_table,
)
from tillflow.storage import Scratch, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on `labels`. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, train_lexicon(spark, docs, sf_dir), TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by at least 80% Jaccard similarity over 5-word shingles.

    Each group keeps a single row with its smallest ID. Rows with no words or a null ID are ungrouped and kept.
    """
    return near_duplicates.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a `benchmark` item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times to match the source mixture. Documents with no words are dropped."""
    return mixing.resample_documents(docs, MIXTURE_CONFIG)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Identical texts share a shard, and null text is treated as empty."""
    return sharding.assign_shards(
        docs,
        length(to_utf8_bytes("text")) + 1,
        to_utf8_bytes("text"),
        col("doc_id"),
        NUM_SHARDS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is written to Parquet and deleted once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in intermediate_stages:
            docs, previous_docs = scratch.table(stage(spark, docs, sf_dir)), docs
            scratch.free(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
