"""Rule-based routing of CDC events to fact topics and dimension tables.

Rules and changes share one log, so each change is routed by the rule in effect at its log position.
Unless `honor_deletes` is set, a deleted rule stays in effect until another one replaces it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    find_in_set,
    forall,
    lead,
    lit,
    map_filter,
    map_keys,
    max_by,
    size,
    split,
    struct,
    to_json,
    transform,
    trim,
    when,
)

from tillflow import schemas
from tillflow.codes import DIMENSION_SINK, FACT_SINK
from tillflow.operators.changes import drop_deletes
from tillflow.operators.rows import prepare_for_skew_join, first_per_key

_RULE_KEY = ("source_table", "operate_type")

# Names from rules are used as directory and column names, so restrict them to safe characters.
_DIMENSION_NAME_PATTERN = r"^[a-z][a-z0-9_]*\z"
_FACT_NAME_PATTERN = r"^[A-Za-z][A-Za-z0-9_]{0,199}\z"


def _is_upsert() -> Column:
    return col("op") != "d"


def current_rules(rule_changes: DataFrame, honor_deletes: bool = False) -> DataFrame:
    """Return the latest rule per source table and operation, flagged if it was deleted at the source."""
    rule = struct(col("seq").alias("rule_seq"), *schemas.RULE_SINK_FIELDS.names)
    latest = rule_changes.groupBy(*_RULE_KEY).agg(
        F.max(when(_is_upsert(), rule)).alias("rule"),
        max_by(~_is_upsert(), "seq").alias("is_deleted"),
    )
    rules = latest.filter(col("rule").isNotNull()).select(
        *_RULE_KEY, "rule.*", "is_deleted"
    )
    return rules.filter(~col("is_deleted")) if honor_deletes else rules


def keep_columns(row_image: Column, sink_columns: Column) -> Column:
    """Filter a row image to the comma-separated `sink_columns`. Names are matched exactly, without trimming."""
    return map_filter(row_image, lambda name, _: find_in_set(name, sink_columns) > 0)


def route_changes(
    changes: DataFrame, rule_changes: DataFrame, honor_deletes: bool = False
) -> DataFrame:
    """Assign each non-delete change a `route`: fact, dimension, dropped or unmatched.

    Facts and dimensions also get their `sink_table`, and their `fields` are filtered to the rule's
    columns. Other changes keep their full row image so they can be inspected and replayed.
    """
    effective_rule_changes = (
        rule_changes if honor_deletes else rule_changes.filter(_is_upsert())
    )
    replaced_at = lead("seq").over(Window.partitionBy(*_RULE_KEY).orderBy("seq"))
    rules = (
        effective_rule_changes.withColumn("replaced_at", replaced_at)
        .filter(_is_upsert())
        .select(
            *_RULE_KEY,
            col("seq").alias("rule_seq"),
            "replaced_at",
            "sink_type",
            "sink_table",
            "sink_columns"
        )
    )
    join_conditions = [
        col("tableName") == col("source_table"),
        col("type") == col("operate_type"),
        col("seq") > col("rule_seq"),
        col("replaced_at").isNull() | (col("seq") <= col("replaced_at")),
    ]
    route = (
        when(col("rule_seq").isNull(), "unmatched")
        .when(col("sink_table").isNull() | col("sink_columns").isNull(), "dropped")
        .when(col("sink_type") == FACT_SINK, "fact")
        .when(col("sink_type") == DIMENSION_SINK, "dimension")
        .otherwise("dropped")
    )
    has_sink = route.isin("fact", "dimension")
    after_image = col("after")
    return (
        drop_deletes(changes)
        .join(prepare_for_skew_join(rules), join_conditions, "left")
        .select(
            "seq",
            col("commit_time").alias("ingest_time"),
            col("tableName").alias("table_name"),
            col("type").alias("change_type"),
            route.alias("route"),
            when(has_sink, col("sink_table")).alias("sink_table"),
            when(has_sink, keep_columns(after_image, col("sink_columns")))
            .otherwise(after_image)
            .alias("fields"),
        )
    )


def judge_dimension_rules(rule_changes: DataFrame) -> DataFrame:
    """Validate the rules that define a dimension table, recording any rejection reason in `problem`."""
    column_names = col("column_names")
    key_column = col("key_column")
    dimension_rules = rule_changes.filter(
        _is_upsert()
        & (col("sink_type") == DIMENSION_SINK)
        & col("sink_table").isNotNull()
        & col("sink_columns").isNotNull()
    ).withColumns(
        {
            "column_names": transform(
                split("sink_columns", ","), lambda name: trim(name)
            ),
            "key_column": coalesce("sink_pk", lit("id")),
        }
    )
    validation_error = (
        when(~col("sink_table").rlike(_DIMENSION_NAME_PATTERN), "unsafe_table_name")
        .when(
            ~forall(column_names, lambda name: name.rlike(_DIMENSION_NAME_PATTERN)),
            "unsafe_column_name",
        )
        .when(
            size(array_distinct(column_names)) < size(column_names), "repeated_column"
        )
        .when(~array_contains(column_names, key_column), "key_not_listed")
    )
    return dimension_rules.withColumn("problem", validation_error)


def get_dimension_layouts(validated_rules: DataFrame) -> DataFrame:
    """Return each dimension table's layout, as defined by the first valid rule for that table."""
    return first_per_key(
        validated_rules.filter(col("problem").isNull()), "sink_table"
    ).select(
        "sink_table",
        "column_names",
        "key_column",
        coalesce("sink_extend", lit("")).alias("table_options"),
        col("seq").alias("created_seq"),
    )


def validate_routes(routed_changes: DataFrame, layouts: DataFrame) -> DataFrame:
    """Validate fact and dimension changes against their sink, recording any rejection reason in `problem`.

    Dimension changes also get their table's `column_names` and `key_column`.
    """
    field_names = map_keys("fields")
    route = col("route")
    fact_error = when(
        ~col("sink_table").rlike(_FACT_NAME_PATTERN), "unsafe_table_name"
    ).when(
        ~forall(field_names, lambda name: name.rlike(_FACT_NAME_PATTERN)),
        "unsafe_column_name",
    )
    dimension_error = (
        when(
            col("created_seq").isNull() | (col("created_seq") >= col("seq")), "no_table"
        )
        .when(~array_contains(field_names, col("key_column")), "no_key")
        .when(size(array_except(field_names, "column_names")) > 0, "unknown_column")
    )
    validation_error = when(route == "fact", fact_error).when(
        route == "dimension", dimension_error
    )
    return routed_changes.join(layouts, "sink_table", "left").select(
        *routed_changes.columns,
        "column_names",
        "key_column",
        validation_error.alias("problem")
    )


def split_routes(
    validated_changes: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return valid facts, valid dimension changes, and audit records for everything except the valid facts."""
    is_valid = col("problem").isNull()
    route = col("route")
    is_valid_fact = is_valid & (route == "fact")
    serialized = validated_changes.withColumn("payload", to_json("fields"))
    return (
        serialized.filter(is_valid_fact),
        validated_changes.filter(is_valid & (route == "dimension")),
        serialized.filter(~is_valid_fact),
    )
