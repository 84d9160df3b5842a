"""Detect benchmark contamination in training documents with spaced seeds, using only DataFrame functions.

A seed is the hash of the words at a mask's 1 positions, so a substitution at a 0 position does not change
it. Document seeds are joined to benchmark seeds, and each candidate match is then verified by comparing
the surrounding words (Ma, Tromp and Li, "PatternHunter", 2002).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    when,
    xxhash64,
    zip_with,
)

from tillflow.llm.tables import pack_rows, apply_bloom_filter, text_hash, unpack_rows
from tillflow.operators.rows import join_null_safe
from tillflow.storage import materialize

# A word is an alphanumeric sequence or a single CJK character, since those scripts are written without spaces.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
_ROW_KEY = ("doc_id", "text_hash")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _find_uncovered_substitutions(
    masks: tuple[str, ...], length: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return `substitutions` positions among `length` words that would invalidate every seed, or None."""
    placements = [
        {start + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for start in range(length - len(mask) + 1)
    ]
    for positions in combinations(range(length), substitutions):
        if not any(placement.isdisjoint(positions) for placement in placements):
            return positions
    return None


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for an overlap: `window` aligned words with at most `substitutions` mismatches.

    Case and punctuation are ignored. Shorter items must match over their full length, at no higher a
    substitution rate: by default one substitution for 7 to 12 words, and none below that. `masks` must
    cover every combination of substitution positions to guarantee no false negatives. `short_masks` are
    the fallback for items too short for that guarantee.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111001011")
    short_masks: tuple[str, ...] = ("111011", "11011")

    def __post_init__(self) -> None:
        uncovered = _find_uncovered_substitutions(
            self.masks, self.window, self.substitutions
        )
        if uncovered is not None:
            raise ValueError(
                f"the masks miss an overlap whose words {uncovered} are substituted"
            )

    def allowed(self, length: int) -> int:
        """Return the maximum number of substitutions in an overlap of `length` words."""
        return self.substitutions * length // self.window

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return the first mask set that detects every overlap of `length` words, falling back to a contiguous mask."""
        max_substitutions = self.allowed(length)
        mask_sets = [self.masks, *((mask,) for mask in self.short_masks)]
        contiguous_mask = "1" * (length // (max_substitutions + 1))
        return next(
            (
                masks
                for masks in mask_sets
                if _find_uncovered_substitutions(masks, length, max_substitutions)
                is None
            ),
            (contiguous_mask,),
        )

    @property
    def lead(self) -> int:
        """Maximum number of words by which a window's start can precede its seed."""
        return max(
            length - len(mask)
            for length in range(1, self.window + 1)
            for mask in self.masks_for(length)
        )


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping document, benchmark item (`item_id`, `text`) and alignment.

    Overlaps span the zero-based word range [`start`, `stop`) in the document and begin at word `item_start`
    in the item. Null and empty texts never match, and duplicate rows are reported once. Only seeds that
    pass a fixed-size Bloom filter are shuffled, along with their context words; full documents are not.
    An item made up of a few common words matches every document that contains them consecutively.
    """
    items_df = _tokenize(
        benchmark_df.select("item_id", "text").distinct(), col("item_id")
    )
    items_df = items_df.withColumn(
        "length", when(size("words") > 0, least(size("words"), lit(rule.window)))
    )
    lengths_by_mask = _select_required_masks(items_df, rule)
    item_seeds_df = materialize(
        _explode_seeds(
            items_df,
            {
                mask: col("length").isin(lengths)
                for mask, lengths in lengths_by_mask.items()
            },
        ).select(
            "seed",
            "item_id",
            col("position").alias("item_position"),
            "length",
            _context_words(rule).alias("item_context"),
        )
    )
    doc_seeds_df = _explode_seeds(
        _tokenize(docs_df, col("doc_id"), text_hash()),
        dict.fromkeys(lengths_by_mask, lit(True)),
    )
    doc_seeds_df = apply_bloom_filter(doc_seeds_df, "seed", item_seeds_df)
    candidates_df = doc_seeds_df.select(
        *_ROW_KEY, "seed", "position", _context_words(rule).alias("context")
    ).join(item_seeds_df, "seed")

    # Comparisons outside either text are null, so windows containing them sum to null and are filtered out.
    mismatch_flags = zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: (doc_word != item_word).cast("int"),
    )
    start = col("start")
    length = col("length")
    shift = col("shift")
    n_mismatches = aggregate(
        F.slice("differs", shift + rule.lead + 1, length),
        lit(0),
        lambda acc, flag: acc + flag,
    )
    max_substitutions = lit(
        [rule.allowed(n_words) for n_words in range(rule.window + 1)]
    )[length]
    windows_df = (
        candidates_df.withColumn("differs", mismatch_flags)
        .withColumn("shift", explode(sequence(lit(-rule.lead), lit(0))))
        .filter(n_mismatches <= max_substitutions)
        .withColumn("start", col("position") + shift)
    )
    return (
        windows_df.groupBy(
            *_ROW_KEY,
            "item_id",
            (col("position") - col("item_position")).alias("alignment"),
        )
        .agg(F.min(start).alias("start"), F.max(start + length).alias("stop"))
        .select(
            *_ROW_KEY,
            "item_id",
            start,
            "stop",
            (start - col("alignment")).alias("item_start"),
        )
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add `contaminated`, `n_items` (number of items matched) and `overlap_words` (longest overlap) columns."""
    overlap_stats_df = (
        find_overlaps(docs_df, benchmark_df, rule)
        .groupBy(*_ROW_KEY, "item_id")
        .agg(F.max(col("stop") - col("start")).alias("words"))
        .groupBy(*_ROW_KEY)
        .agg(count("*").alias("items"), F.max("words").alias("words"))
    )
    return unpack_rows(
        join_null_safe(pack_rows(docs_df), overlap_stats_df, _ROW_KEY, "left"),
        contaminated=col("items").isNotNull(),
        n_items=coalesce("items", lit(0)),
        overlap_words=coalesce("words", lit(0)),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item."""
    contaminated_keys_df = find_overlaps(docs_df, benchmark_df, rule).select(*_ROW_KEY)
    return unpack_rows(
        join_null_safe(pack_rows(docs_df), contaminated_keys_df, _ROW_KEY, "left_anti")
    )


def _word_at(offset: int) -> Column:
    return get("words", col("position") + offset)


def _tokenize(df: DataFrame, *key_columns: Column) -> DataFrame:
    return df.select(
        *key_columns,
        regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words"),
    )


def _select_required_masks(
    items_df: DataFrame, rule: OverlapRule
) -> dict[str, list[int]]:
    """Map masks to the lengths they cover. Unused masks are omitted, as each adds one seed per corpus word."""
    item_lengths = items_df.agg(collect_set("length")).first()[0]
    lengths_by_mask: dict[str, list[int]] = {}
    for length in sorted({rule.window, *item_lengths}, reverse=True):
        for mask in rule.masks_for(length):
            lengths_by_mask.setdefault(mask, []).append(length)
    return lengths_by_mask


def _explode_seeds(df: DataFrame, mask_conditions: Mapping[str, Column]) -> DataFrame:
    """Emit one `seed` row per applicable mask and `position` in `words` where the mask fits."""
    seeds = (
        when(
            condition & _word_at(len(mask) - 1).isNotNull(),
            xxhash64(lit(index), *map(_word_at, _mask_offsets(mask))),
        )
        for index, (mask, condition) in enumerate(mask_conditions.items())
    )
    # Use an outer generator so the optimizer does not infer a non-empty filter that tokenizes each text again.
    return (
        df.select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("seed", explode(array(*seeds)))
        .filter(col("seed").isNotNull())
    )


def _context_words(rule: OverlapRule) -> Column:
    """Return the words spanning all windows that can contain a seed at `position`."""
    return array(*map(_word_at, range(-rule.lead, rule.window)))
