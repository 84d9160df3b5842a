"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are ordered by hash, concatenated, repeated as needed and split into blocks with
equal word counts. Slot i of the mixture is assigned to the source whose interval of the cumulative
targets contains the i-th van der Corput point, and a source's n-th slot gets its n-th block. This keeps
every contiguous range of the mixture, as well as the whole, within a few blocks of the target weights.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from tillflow.llm.tables import (
    literal_table,
    deduplicate_by_key,
    text_hash,
    unpack_rows,
)
from tillflow.operators.rows import (
    prepare_for_skew_join,
    join_null_safe,
    with_range_bucket,
)
from tillflow.operators.sequences import running_sum, with_running_aggregates
from tillflow.storage import Scratch, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PLAN_SCHEMA = "number int, source string, source_size long, target double, words long"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    `weights` is either a mapping by source, where missing sources get 0, or a sequence assigned round-robin
    to the sources in code point order, nulls last. The mixture has `volume` times as many words as the
    corpus, with each source capped at `max_epochs` repetitions. Exceeding `max_sources` raises an error,
    because the targets are computed on the driver and broadcast.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    seed: int = 0
    max_sources: int = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """Mixing result. Each row of `pieces` places a document's word range [`start`, `stop`) at `slot` and `offset`.

    Slots define the order and are not contiguous. All blocks are full except each source's last, which is
    truncated at its target. `usage` has one row per input row, with its `size`, its source's `source_size`
    and `target`, and the number of words `taken` from it.
    """

    pieces: DataFrame
    usage: DataFrame


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Allocate words to sources by weight, capping each at `max_epochs` and redistributing the excess."""
    positive_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(positive_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for index in sorted(
        positive_weights, key=lambda index: sizes[index] / positive_weights[index]
    ):
        targets[index] = min(
            remaining_words * positive_weights[index] / remaining_weight,
            Fraction(max_epochs * sizes[index]),
        )
        remaining_words = remaining_words - targets[index]
        remaining_weight = remaining_weight - positive_weights[index]
    return targets


def mix_sources(docs: DataFrame, config: MixtureConfig) -> Mixture:
    """Build a mixture from `docs` in which each `source` contributes its rounded target word count.

    Null is treated as a regular source. Texts without words contribute nothing. Duplicate rows count as
    separate documents. The result depends only on the rows and `config`, not on partitioning.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    with Scratch() as scratch:
        doc_sizes = scratch.table(
            docs.select(*_key_columns(), word_count.alias("size"))
        )
        plan_rows = _build_plan(doc_sizes, config)
        plan = broadcast(literal_table(docs.sparkSession, _PLAN_SCHEMA, plan_rows))
        sort_key = xxhash64("doc_id", "text_hash", lit(config.seed))
        docs_with_plan = join_null_safe(doc_sizes, plan, ["source"]).withColumn(
            "draw", sort_key
        )
        doc_offsets = materialize(
            with_running_aggregates(
                docs_with_plan,
                ["number"],
                ["draw", "doc_id"],
                end=running_sum(col("size")),
            )
        )
    block_counts = [
        -(-target_words // config.block_words) for *_, target_words in plan_rows
    ]
    segments = _cut(doc_offsets, config).join(
        _build_schedule(docs.sparkSession, block_counts), ["number", "block"]
    )

    # The source and end offset uniquely identify each non-empty document.
    join_keys = ["number", "end", "size"]
    words_taken = segments.groupBy(*join_keys).agg(
        F.sum(col("stop") - col("start")).alias("taken")
    )
    usage = doc_offsets.join(
        prepare_for_skew_join(words_taken), join_keys, "left"
    ).fillna(0, "taken")
    return Mixture(
        segments.select(
            "slot", "offset", "source", "doc_id", "text_hash", "epoch", "start", "stop"
        ),
        usage.select(
            "doc_id", "text_hash", "source", "size", "source_size", "target", "taken"
        ),
    )


def resample_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row of `docs` as many times as it appears in the mixture.

    The document truncated at each source's target is counted if at least half of it is used.
    Rows with the same id, text and source are duplicates, and an arbitrary one represents them all.
    """
    used_docs = mix_sources(docs, config).usage.filter(col("taken") > 0)
    repeat_count = F.round(col("taken") / col("size")).cast("long")
    copy_counts = used_docs.groupBy(
        struct("doc_id", "text_hash", "source").alias("identity")
    ).agg(F.sum(repeat_count).alias("copies"))
    sampled_docs = deduplicate_by_key(docs, *_key_columns()).join(
        copy_counts.filter(col("copies") > 0), "identity"
    )
    return unpack_rows(
        sampled_docs.withColumn("copy", explode(sequence(lit(1), "copies")))
    )


def _key_columns() -> list[Column]:
    return [col("doc_id"), text_hash(), col("source").cast("string").alias("source")]


def _build_plan(doc_sizes: DataFrame, config: MixtureConfig) -> list[tuple]:
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .limit(config.max_sources + 1)
        .collect()
    )
    if len(totals) > config.max_sources:
        raise ValueError(
            f"there are more than {config.max_sources} sources; group them or raise max_sources"
        )
    sizes = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
    if isinstance(config.weights, Mapping):
        weights = [config.weights.get(source, 0) for source in sizes]
    else:
        weights = [weight for _, weight in zip(sizes, cycle(config.weights))]
    targets = compute_source_targets(
        list(sizes.values()), weights, config.volume, config.max_epochs
    )
    return [
        (index, source, size, float(target), round(target))
        for index, ((source, size), target) in enumerate(zip(sizes.items(), targets))
    ]


def _build_schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign each `slot` a source `number` and a `block` index within that source.

    The first 2**bits van der Corput points are the multiples of 2**-bits, so once scaled to integers they
    index each block exactly once. Points beyond the last block are skipped.
    """
    boundaries = list(accumulate(block_counts))
    bits = max(sum(block_counts) - 1, 0).bit_length()
    slots = spark.range(1 << bits).select(
        col("id").alias("slot"), _reverse_bits("id", bits).alias("point")
    )
    assigned_slots = with_range_bucket(
        slots.filter(col("point") < sum(block_counts)), "point", boundaries, "number"
    )
    ranked = with_running_aggregates(
        assigned_slots, ["number"], ["slot"], rank=running_sum(lit(1))
    )
    return ranked.select("slot", "number", (col("rank") - 1).alias("block"))


def _reverse_bits(column: str, num_bits: int) -> Column:
    """Return the lowest `num_bits` bits of `column` in reverse order."""
    shifted_bits = (
        shiftleft(shiftright(column, bit).bitwiseAND(1), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    return sum(shifted_bits, lit(0).cast("long"))


def _cut(doc_offsets: DataFrame, config: MixtureConfig) -> DataFrame:
    """Split documents at block boundaries into one row per document, epoch and block, up to the source's target."""
    first_word = col("first")
    last_word = col("last")
    block_words = lit(config.block_words)
    block_start = col("block") * block_words
    doc_epochs = (
        doc_offsets.withColumn(
            "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
        )
        .withColumn(
            "first", col("epoch") * col("source_size") + col("end") - col("size")
        )
        .withColumn("last", least(first_word + col("size"), "words") - 1)
        .filter(first_word <= last_word)
    )
    block_indices = sequence(
        call_function("div", first_word, block_words),
        call_function("div", last_word, block_words),
    )
    return doc_epochs.withColumn("block", explode(block_indices)).withColumns(
        {
            "offset": greatest(first_word - block_start, lit(0)),
            "start": greatest(block_start - first_word, lit(0)),
            "stop": least(block_start + block_words, last_word + 1) - first_word,
        }
    )
