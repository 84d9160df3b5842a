"""Log messages for downstream consumers, preserving the app's nested JSON and any unknown fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    map_concat,
    map_filter,
    posexplode,
    size,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tillflow.functions.documents import parse_json_object
from tillflow.functions.pages import is_entry
from tillflow.operators.rows import union_all
from tillflow.operators.visits import get_daily_unique_visits, detect_bounces
from tillflow.schemas import ARRIVAL, ROW_IMAGE, RAW_LINE, build_schema

# Topic names that downstream consumers depend on.
STARTS_TOPIC = "dwd_start_log"
PAGES_TOPIC = "dwd_page_log"
DISPLAYS_TOPIC = "dwd_display_log"
UNIQUE_VISITS_TOPIC = "dwm_unique_visit"
BOUNCES_TOPIC = "dwm_user_jump_detail"


def build_log_messages(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Build one unchanged message per cleaned line, plus one per impression with its parent `page_id`."""
    raw_displays = parse_json_object(
        col("payload"), build_schema(displays=ROW_IMAGE.valueType)
    )["displays"].try_cast(ArrayType(ROW_IMAGE))
    display_fields = map_filter(
        coalesce("element", create_map().cast(ROW_IMAGE)),
        lambda name, _: name != "page_id",
    )
    page_id_map = create_map(lit("page_id"), col("page_id").cast("variant"))
    display_messages = (
        pages.filter(size("displays") > 0)
        .select(
            *ARRIVAL.names,
            "page_id",
            posexplode(raw_displays).alias("index", "element")
        )
        .withColumn("payload", to_json(map_concat(display_fields, page_id_map)))
        .select(
            *RAW_LINE.names,
            (col("index") + 1).alias("pos"),
            lit(DISPLAYS_TOPIC).alias("topic")
        )
    )
    return union_all(
        [
            _to_topic_messages(starts, STARTS_TOPIC),
            _to_topic_messages(pages, PAGES_TOPIC),
            display_messages,
        ]
    )


def extract_page_views(page_messages: DataFrame) -> DataFrame:
    """Extract the page views that `build_visit_messages` needs from parsed page messages.

    Only entry pages can be published, so `payload` is null for all other views.
    """
    entry_payload = when(is_entry(), col("payload")).alias("payload")
    return page_messages.filter(col("verdict") == "page").select(
        *ARRIVAL.names, entry_payload, "mid", "ts", "last_page_id"
    )


def build_visit_messages(
    page_views: DataFrame, time_zone: str, bounce_timeout_ms: int
) -> DataFrame:
    """Build messages for daily unique visits and bounces, leaving their payloads unchanged."""
    visits = get_daily_unique_visits(page_views, time_zone)
    bounces = detect_bounces(page_views, bounce_timeout_ms)
    return union_all(
        [
            _to_topic_messages(visits, UNIQUE_VISITS_TOPIC),
            _to_topic_messages(bounces, BOUNCES_TOPIC),
        ]
    )


def _to_topic_messages(lines: DataFrame, topic: str) -> DataFrame:
    return lines.select(*RAW_LINE.names, lit(0).alias("pos"), lit(topic).alias("topic"))
