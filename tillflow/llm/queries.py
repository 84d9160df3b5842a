"""Named `(spark, data_dir)` queries that run each corpus operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size, xxhash64

from tillflow.llm import (
    decontamination,
    extraction,
    language,
    mixing,
    near_duplicates,
    repeats,
    sharding,
    toxicity,
    vector_search,
    warc,
)
from tillflow.llm.batches import to_utf8_bytes
from tillflow.llm.odd_sketches import SimilarityConfig
from tillflow.session import apply_defaults
from tillflow.storage import create_scratch_folder

TOXICITY_THRESHOLD = 0.3
MIXTURE_CONFIG = mixing.MixtureConfig(weights=(5, 2, 1), volume=1.0, max_epochs=3)
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = language.fit_language_model(docs.filter(~is_held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's size stats and a digest of its remaining text."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extraction.extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def train_lexicon(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.Lexicon:
    """Fit the toxicity lexicon, holding out 25% of the labels."""
    return toxicity.fit_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those at or above the rejection threshold."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_lexicon(spark, docs, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and benchmark overlap counts for each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "overlap_words")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to a WARC archive in a new scratch folder and read the records back."""
    path = create_scratch_folder(spark, "archive").path
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    text = to_utf8_bytes("text")
    summaries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        summaries, col("size"), col("text_hash"), col("doc_id"), NUM_SHARDS
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% or higher Jaccard similarity on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    config = SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.group_near_duplicates(docs, config).drop("text_hash")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose ID is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = vector_search.build_index(vectors, neighbours=10)
    return vector_search.search(index, vectors.filter(col("vec_id") % 100 == 0))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mixture."""
    usage = mixing.mix_sources(
        read_table(spark, data_dir, "documents"), MIXTURE_CONFIG
    ).usage
    return usage.select("doc_id", "size", "source_size", "target", "taken")
