"""Relational helpers for the corpus operators, implemented using only DataFrame functions."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    from_json,
    inline,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillflow.operators.rows import prepare_for_skew_join

_BLOOM_WORD_INDEX_BITS = 20
_BLOOM_NUM_HASHES = 4


def uniform_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / (1 << 52)


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most `max_rows` of the `total_rows` input rows by the hash of `key`."""
    return _bottom_k_sample(df, uniform_hash(key) * total_rows, max_rows)


def balanced_sample(
    df: DataFrame, key: str, label_col: str, max_rows: int
) -> DataFrame:
    """Return a stratified sample of at most `max_rows`, split evenly across labels where row counts allow.

    Adds a `population` column with the input row count of each label.
    """
    label_counts = df.groupBy(label_col).agg(count("*").alias("population"))
    return _bottom_k_sample(
        df.join(prepare_for_skew_join(label_counts), label_col),
        uniform_hash(key) * col("population"),
        max_rows,
    )


def _bottom_k_sample(df: DataFrame, expected_rank: Column, max_rows: int) -> DataFrame:
    # Pre-filter so that, with many partitions, each does not send `max_rows` rows to the final merge.
    return (
        df.filter(expected_rank <= 2 * max_rows + 64)
        .orderBy(expected_rank)
        .limit(max_rows)
    )


def apply_bloom_filter(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose `key` occurs in `keys_df`, plus some false positives, without shuffling `df`.

    Broadcasts a Bloom filter of at most 2**20 64-bit words, regardless of the key count. The false positive
    rate climbs beyond roughly ten million keys, but there are never false negatives.
    """
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_INDEX_BITS)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_NUM_HASHES)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", lit(1).cast("long"), p) for p in bit_positions),
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        bitwise_not(col("_bits")).bitwiseAND(mask) == 0
    )
    return df.join(broadcast(bitmap), might_contain).drop("_word", "_bits")


def literal_table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def text_hash() -> Column:
    """Hash `text` to distinguish rows that have the same ID but different texts."""
    return xxhash64("text").alias("text_hash")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct, alongside `doc_id` and `text_hash`, to avoid column name clashes."""
    return docs.select(struct("*").alias("row"), "doc_id", text_hash())


def deduplicate_by_key(docs: DataFrame, *key_cols: Column) -> DataFrame:
    """Deduplicate on `key_cols`, returning each document as a `row` struct and its key as an `identity` struct.

    Struct equality is null-safe for fields, so joining on `identity` does not reshuffle the documents.
    """
    keyed = docs.select(struct("*").alias("row"), struct(*key_cols).alias("identity"))
    # Fields read from storage are nullable. Cast up front, since a cast in the join would trigger another shuffle.
    nullable_key = col("identity").cast(keyed.schema["identity"].dataType.toNullable())
    return keyed.withColumn("identity", nullable_key).dropDuplicates(["identity"])


def unpack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the `row` struct into columns and append `extra_cols`, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    fields = (col("row")[name].alias(name) for name in names)
    return df.select(
        *fields, *(column.alias(name) for name, column in extra_cols.items())
    )
