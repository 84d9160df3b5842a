"""Parsing and filtering of user events, with the user table as an allowlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_millis, when

from tillflow import schemas
from tillflow.functions.documents import to_untyped_schema
from tillflow.functions.numbers import to_integer
from tillflow.functions.times import age_years, local_date
from tillflow.operators.records import with_parsed_json
from tillflow.operators.rows import repartition_if_needed


def parse_user_events(lines: DataFrame) -> DataFrame:
    """Parse each line into event fields, setting `verdict` to the rejection reason for invalid lines.

    An event without a product has `product_id` 0.
    """
    document = col("document")
    product_id = to_integer(coalesce(document["productID"], lit("0")))
    rejection_reason = when(document.isNull(), "not_object").when(
        product_id.isNull(), "bad_product"
    )
    return with_parsed_json(
        repartition_if_needed(lines), to_untyped_schema(schemas.USER_EVENT)
    ).select(
        *lines.columns,
        document["userID"].alias("user_id"),
        document["eventTime"].alias("event_time"),
        document["eventType"].alias("event_type"),
        product_id.alias("product_id"),
        rejection_reason.alias("verdict"),
    )


def allowlist_enrich(events: DataFrame, users: DataFrame, as_of: Column) -> DataFrame:
    """Keep events from known users and add each user's name and age on the date `as_of`."""
    known_users = users.select(
        col("id").cast("string").alias("user_id"),
        "user_name",
        age_years(col("birthday"), as_of).alias("user_age"),
    )
    return events.join(known_users, "user_id")


def allowlist_by_poll(events: DataFrame, polls: DataFrame, time_zone: str) -> DataFrame:
    """Join each event to its user's row as of the last midnight poll before ingestion, dropping unmatched events."""
    poll_date = col("poll_dt")
    dated_events = events.withColumn(
        "poll_dt", local_date(unix_millis("ingest_time"), time_zone)
    )
    join_conditions = [
        col("user_id") == col("id").cast("string"),
        col("first_poll").isNull() | (col("first_poll") <= poll_date),
        col("next_poll").isNull() | (poll_date < col("next_poll")),
    ]
    joined = dated_events.join(polls, join_conditions).drop(
        "id", "first_poll", "next_poll"
    )
    return joined.withColumn("poll_dt", poll_date.cast("string"))
