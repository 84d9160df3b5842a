"""Parse raw app log lines into app starts, page views and impressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_sub,
    lit,
    min_by,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from tillflow import schemas
from tillflow.functions.documents import (
    parse_json_object,
    replace_nested_field,
    cast_field,
    cast_fields,
    to_untyped_schema,
)
from tillflow.functions.times import local_date
from tillflow.operators.records import with_parsed_json
from tillflow.operators.rows import repartition_if_needed
from tillflow.storage import materialize

DIRTY_VERDICTS = ("not_object", "no_mid", "bad_ts")
PAGE_VERDICTS = ("no_page", "page")

# `start` is read as a string first, because any non-empty value marks the line as an app start.
_LINE_SCHEMA = schemas.build_schema(
    common=to_untyped_schema(schemas.DEVICE),
    page=to_untyped_schema(schemas.PAGE),
    start=schemas.TEXT,
    ts=schemas.TEXT,
)
_DISPLAYS_SCHEMA = schemas.build_schema(displays=ArrayType(schemas.DISPLAY))
_RAW_DISPLAYS_SCHEMA = schemas.build_schema(displays=ArrayType(schemas.TEXT))


def parse_log(lines: DataFrame, with_displays: bool = True) -> DataFrame:
    """Parse each log line into typed fields and classify it in a `verdict` column.

    The verdict is the first match among `not_object`, `no_mid`, `bad_ts` (these three are
    dirty), `start`, `no_page` (a page line without a page object) and `page`. The raw line stays
    in `payload` to preserve unknown fields. Disabling `with_displays` halves the parsing work.
    """
    document = col("document")
    ts = cast_field(document, "ts", schemas.LONG)
    verdict = (
        when(document.isNull(), "not_object")
        .when(document["common"]["mid"].isNull(), "no_mid")
        .when(ts.isNull(), "bad_ts")
        .when(document["start"] != "", "start")
        .when(document["page"].isNotNull(), "page")
        .otherwise("no_page")
    )
    parsed = with_parsed_json(
        repartition_if_needed(lines),
        (
            schemas.build_schema(_LINE_SCHEMA, _DISPLAYS_SCHEMA)
            if with_displays
            else _LINE_SCHEMA
        ),
    )
    return parsed.withColumn(
        "start", parse_json_object(document["start"], to_untyped_schema(schemas.START))
    ).select(
        *lines.columns,
        verdict.alias("verdict"),
        ts.alias("ts"),
        "document.common.*",
        *cast_fields(col("start"), schemas.START),
        *cast_fields(document["page"], schemas.PAGE),
        *(["document.displays"] if with_displays else []),
    )


def split_dirty(parsed_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a parsed log into clean and dirty lines."""
    is_dirty = col("verdict").isin(*DIRTY_VERDICTS)
    return parsed_log.filter(~is_dirty), parsed_log.filter(is_dirty)


def split_log(clean_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clean lines into app starts and page lines."""
    verdict = col("verdict")
    return clean_lines.filter(verdict == "start"), clean_lines.filter(
        verdict.isin(*PAGE_VERDICTS)
    )


def page_views(page_lines: DataFrame) -> DataFrame:
    """Return the lines that have a page object, projected to the page log schema."""
    return page_lines.filter(col("verdict") == "page").select(*schemas.PAGE_LOG.names)


def explode_displays(page_lines: DataFrame) -> DataFrame:
    """Return one row per impression, with its 1-based position, page ID and own JSON payload."""
    raw_displays = parse_json_object(col("payload"), _RAW_DISPLAYS_SCHEMA)[
        "displays"
    ].alias("payload")
    exploded_displays = posexplode(arrays_zip("displays", raw_displays)).alias(
        "index", "shown"
    )
    return (
        page_lines.filter(size("displays") > 0)
        .select("seq", "page_id", exploded_displays)
        .select(
            "seq",
            (col("index") + 1).alias("pos"),
            "page_id",
            "shown.displays.*",
            "shown.payload",
        )
    )


def is_flagged_new() -> Column:
    """Return a predicate matching clean lines that flag their device as new."""
    return col("is_new").eqNullSafe("1") & ~col("verdict").isin(*DIRTY_VERDICTS)


def get_first_new_flags(parsed_log: DataFrame) -> DataFrame:
    """Return each `mid` flagged as new, with the `seq` of its first flagged line."""
    return (
        parsed_log.filter(is_flagged_new())
        .groupBy("mid")
        .agg(F.min("seq").alias("seq"))
    )


def repair_new_flag(clean_lines: DataFrame, first_new_flags: DataFrame) -> DataFrame:
    """Reset `is_new` from "1" to "0", except on lines whose `seq` is in `first_new_flags`.

    Apps set the flag again after each reinstall. Only flagged lines are joined, so the rest of the
    log is not shuffled. The join key is `seq`, so high-volume devices do not cause skew.
    """
    flagged_lines = clean_lines.filter(is_flagged_new()).join(
        first_new_flags.select("seq", lit(True).alias("_first")), "seq", "left"
    )
    repaired_payload = replace_nested_field(
        col("payload"), "common", "is_new", "1", "0"
    )
    repaired_lines = flagged_lines.withColumns(
        {
            "is_new": when(col("_first"), "1").otherwise("0"),
            "payload": when(col("_first"), col("payload")).otherwise(repaired_payload),
        }
    )
    return clean_lines.filter(~is_flagged_new()).unionByName(
        repaired_lines.drop("_first")
    )


def repair_new_flag_by_first_day(clean_lines: DataFrame, time_zone: str) -> DataFrame:
    """Reset `is_new` from "1" to "0", except on lines from the device's first day.

    This is more lenient than `repair_new_flag`. The first line flagged "1" or "0" determines the
    first day: that line's date for "1", or the previous day for "0".
    """
    reported_flag = col("claimed_new")
    event_date = col("dt")
    with_date = clean_lines.withColumns(
        {"dt": local_date(col("ts"), time_zone), "claimed_new": col("is_new")}
    )
    lines = materialize(with_date.select("seq", "mid", event_date, reported_flag))
    inferred_first_day = when(reported_flag == "1", event_date).otherwise(
        date_sub(event_date, 1)
    )
    first_days = (
        lines.filter(reported_flag.isin("1", "0"))
        .groupBy("mid")
        .agg(
            min_by(inferred_first_day, "seq").alias("dt"), lit(True).alias("_first_day")
        )
    )
    is_stale = (reported_flag == "1") & col("_first_day").isNull()
    return lines.join(first_days, ["mid", "dt"], "left").select(
        "seq",
        "mid",
        event_date.cast("string"),
        reported_flag,
        when(is_stale, "0").otherwise(reported_flag).alias("is_new"),
    )
