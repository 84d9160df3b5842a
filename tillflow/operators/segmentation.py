"""Chinese word segmentation using a vocabulary stored in a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from tillflow.operators.rows import prepare_for_skew_join

_HAN = r"\p{IsHan}"
_PREFIX_LENGTH = 2


def extract_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct run of two or more Chinese characters in `column` as a `word`."""
    words = regexp_extract_all(column, lit(f"{_HAN}{{{_PREFIX_LENGTH},}}"), 0)
    return df.select(explode(words).alias("word")).distinct()


def parse_word_list(word_list: DataFrame) -> DataFrame:
    """Return the distinct trimmed `word` values that consist solely of two or more Chinese characters."""
    word = regexp_extract("word", rf"(?U)^\s*({_HAN}{{{_PREFIX_LENGTH},}})\s*\z", 1)
    return word_list.select(word.alias("word")).filter(col("word") != "").distinct()


def segment(df: DataFrame, column: str, vocabulary: DataFrame) -> DataFrame:
    """Tokenize `column` and explode it into one row per word.

    Text is split at the boundaries between Chinese and other characters. Chinese runs are then
    segmented by forward maximum matching; unmatched text between known words stays a single token.
    Each distinct run is segmented once, by joining its substrings to the vocabulary.
    """
    script_runs = regexp_extract_all(column, lit(f"{_HAN}+|[^{_HAN}]+"), 0)
    runs = df.withColumn("run", explode(script_runs)).drop(column)
    is_chinese = col("run").rlike(f"^{_HAN}")
    words = _segment_runs(runs.filter(is_chinese).select("run").distinct(), vocabulary)
    segmented = (
        runs.filter(is_chinese)
        .join(prepare_for_skew_join(words), "run", "left")
        .withColumn("run", explode(coalesce("words", array("run"))))
        .drop("words")
    )
    return (
        runs.filter(~is_chinese).unionByName(segmented).withColumnRenamed("run", column)
    )


def _segment_runs(runs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the `words` array for each `run` that contains at least one vocabulary word.

    Each exploded offset carries only the run's digest and a lookahead as long as the longest word.
    Repeating the full run at every offset would use memory quadratic in its length.
    """
    run = col("run")
    start = col("start")
    lookahead = col("ahead")
    lengths_by_prefix = vocabulary.select(
        substring("word", 1, _PREFIX_LENGTH).alias("prefix"),
        length("word").alias("length"),
    ).distinct()
    max_word_length = vocabulary.select(F.max(length("word"))).scalar()
    hashed_runs = runs.withColumn("digest", unhex(sha2(run, 256)))
    # Negating the length sorts the longest match at each offset first, so shorter ones are skipped as overlaps.
    span = struct(start, (-length("word")).alias("minus_length"))
    spans = (
        hashed_runs.withColumn("start", explode(sequence(lit(1), length(run))))
        .select("digest", start, substring(run, start, max_word_length).alias("ahead"))
        .withColumn("prefix", substring(lookahead, 1, _PREFIX_LENGTH))
        .join(prepare_for_skew_join(lengths_by_prefix), "prefix")
        .withColumn("word", substring(lookahead, 1, col("length")))
        .join(prepare_for_skew_join(vocabulary), "word", "semi")
        .groupBy("digest")
        .agg(sort_array(collect_list(span)).alias("matches"))
    )
    matches = hashed_runs.join(spans, "digest")

    def append_if_no_overlap(boundaries: Column, match: Column) -> Column:
        extended = concat(
            boundaries, array(match["start"], match["start"] - match["minus_length"])
        )
        return when(match["start"] >= element_at(boundaries, -1), extended).otherwise(
            boundaries
        )

    match_boundaries = aggregate("matches", array(lit(1)), append_if_no_overlap)
    boundaries_df = matches.withColumn(
        "cuts", array_distinct(array_append(match_boundaries, length(run) + 1))
    )
    word_count = size("cuts") - 1
    words = zip_with(
        F.slice("cuts", 1, word_count),
        F.slice("cuts", 2, word_count),
        lambda a, b: substring(run, a, b - a),
    )
    return boundaries_df.select(run, words.alias("words"))
