"""Catalog of the datasets that jobs read and write, with their schemas and locations."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.times import today
from tillflow.operators.changes import capture_changes
from tillflow.operators.enrichment import (
    BASE_DIMENSIONS,
    get_base_dimension,
    apply_dimension_updates,
)
from tillflow.operators.logs import page_views
from tillflow.operators.records import decode_records
from tillflow.schemas import build_schema
from tillflow.session import apply_defaults
from tillflow.settings import Settings
from tillflow.sinks import jdbc
from tillflow.sinks.dimension_store import DimensionStore
from tillflow.sources import kafka
from tillflow.sources.topics import (
    FileTopic,
    FileTopicFamily,
    Source,
    Topic,
    TransformedSource,
)
from tillflow.storage import Folder

# Datasets from upstream systems, by default at `<input_dir>/<name>.parquet`.
INPUTS = {
    "app_log": schemas.RAW_LINE,
    "user_events": schemas.RAW_LINE,
    "db_changes": schemas.RAW_CHANGE,
    "rule_changes": schemas.RULE_CHANGE,
    "page_log": schemas.PAGE_LOG,
    "order_info": build_schema(schemas.ARRIVAL, schemas.ORDER),
    "order_detail": build_schema(schemas.ARRIVAL, schemas.ORDER_LINE),
    "payment_info": build_schema(schemas.ARRIVAL, schemas.PAYMENT),
    "product_actions": build_schema(
        schemas.ACTION, kind=schemas.TEXT, ingest_time=schemas.TIMESTAMP
    ),
    "user_info": schemas.USER,
    "sku_info": schemas.SKU,
    "base_dims": schemas.BASE_DIM,
    "search_log": schemas.SEARCH,
    "word_list": schemas.WORD,
}

# The topics and append-only tables that jobs write, by default at `<output_dir>/<name>`.
OUTPUTS = {
    "raw_log": schemas.RAW_LINE,
    "dirty_log": schemas.DIRTY_LINE,
    "start_log": schemas.CLEAN_START,
    "clean_page_log": schemas.CLEAN_PAGE,
    "display_log": schemas.CLEAN_DISPLAY,
    "unique_visits": schemas.UNIQUE_VISIT,
    "bounces": schemas.BOUNCE,
    "entry_runs": schemas.ENTRY_RUN,
    "change_envelopes": schemas.ENVELOPE,
    "captured_rows": schemas.CAPTURED_ROW,
    "trademark_updates": schemas.TRADEMARK_UPDATE,
    "routing_notes": schemas.ROUTING_AUDIT,
    "refused_rules": schemas.REJECTED_RULE,
    "order_wide": schemas.ORDER_WIDE,
    "payment_wide": schemas.PAYMENT_WIDE,
    "unpaid_order_alerts": schemas.UNPAID_ORDER,
    "visitor_stats": schemas.VISITOR_STATS,
    "product_stats": schemas.PRODUCT_STATS,
    "province_stats": schemas.PROVINCE_STATS,
    "keyword_stats": schemas.KEYWORD_STATS,
    "product_keyword_stats": schemas.KEYWORD_STATS,
    "timed_events": schemas.TIMED_EVENT,
    "allowlisted_events": schemas.ALLOWLISTED_EVENT,
    "bad_user_events": schemas.DIRTY_LINE,
    "polled_events": schemas.POLLED_EVENT,
    "sku_price_history": schemas.PRICE_VERSION,
    "device_sketches": schemas.DEVICE_SKETCH,
    "sku_recommendations": schemas.RECOMMENDATION,
    "bounce_scores": schemas.BOUNCE_SCORE,
    "payment_scores": schemas.PAYMENT_SCORE,
    "buyer_segments": schemas.BUYER_SEGMENT,
}
# Written as JSON Lines for downstream systems; all other outputs are Parquet.
_JSON_OUTPUTS = {"change_envelopes", "captured_rows", "order_wide", "payment_wide"}
# Key columns for outputs that can be stored as SQL tables. Unlisted outputs are keyed by `seq`.
_OUTPUT_KEYS = {
    "visitor_stats": ("stt", "vc", "ch", "ar", "is_new"),
    "product_stats": ("stt", "sku_id"),
    "province_stats": ("stt", "province_id", *schemas.PROVINCE.names),
    "keyword_stats": ("stt", "keyword", "source"),
    "product_keyword_stats": ("stt", "keyword", "source"),
    "display_log": ("seq", "pos"),
    "entry_runs": ("first_seq", "run_length"),
    "trademark_updates": ("seq", "is_add"),
    "sku_price_history": ("sku_id", "version_no"),
    "device_sketches": ("dt", "ch"),
    "sku_recommendations": ("user_id", "rank_no"),
    "payment_scores": ("order_id",),
    "buyer_segments": ("user_id",),
    "order_wide": (),
    "payment_wide": (),
}

# Outputs with one topic per value of a routing column, as (schema, routing column).
TOPIC_FAMILIES = {
    "facts": (schemas.FACT, "sink_table"),
    "log_archive": (build_schema(schemas.RAW_LINE, dt=schemas.TEXT), "dt"),
    "distinct_pages": (schemas.DISTINCT_PAGE, "dt"),
    "log_messages": (schemas.LOG_MESSAGE, "topic"),
}

# Outputs with a custom directory layout: keyed tables and models.
STORES = (
    "dimensions",
    "mirror",
    "captured_tables",
    "daily_traffic",
    "running_revenue",
    "trending_skus",
    "cart_totals",
    "models",
)

# Fact topics that the routing rules must populate for downstream layers.
FACT_TOPICS = {
    "order": "dwd_order_info",
    "line": "dwd_order_detail",
    "payment": "dwd_payment_info",
    "favor": "dwd_favor_info",
    "cart": "dwd_cart_info",
    "refund": "dwd_order_refund_info",
    "comment": "dwd_comment_info",
}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse whose jobs run independently on typed input tables.

    `locations` overrides individual dataset locations by name with a path, Kafka topic or SQL table.
    Streams store their offsets and state under `state_dir`.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    state_dir: str | None = None
    settings: Settings = Settings()
    locations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_names := self.locations.keys() - {
            *INPUTS,
            *OUTPUTS,
            *TOPIC_FAMILIES,
            *STORES,
        }:
            raise ValueError(
                f"there is no data set named {', '.join(sorted(unknown_names))}"
            )
        apply_defaults(self.spark)

    def layered(self) -> "LayeredWarehouse":
        """Return a copy of this warehouse in which each job reads from its upstream layer."""
        return LayeredWarehouse(**vars(self))

    def today(self) -> Column:
        """Return the current local date according to the configured clock."""
        return today(self.settings.clock_ms, self.settings.time_zone)

    def location(self, name: str) -> str:
        default = (
            f"{self.input_dir}/{name}.parquet"
            if name in INPUTS
            else f"{self.output_dir}/{name}"
        )
        return self.locations.get(name, default)

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.location(name))

    def topic(self, name: str) -> Topic:
        """Return an input or output topic. A missing input is an error; a missing output reads as empty."""
        schema = INPUTS.get(name) or OUTPUTS[name]
        location = self.location(name)
        settings = self.settings
        if location.startswith(kafka.SCHEME):
            return kafka.KafkaTopic(
                self.spark,
                *kafka.split_address(location),
                schema,
                settings.max_batch_messages,
            )
        if location.startswith(jdbc.SCHEME):
            commit_log_dir = self.folder("_segments") / name
            key_cols = _OUTPUT_KEYS.get(name, ("seq",))
            return jdbc.JdbcTable(
                self.spark, *location.rsplit("#", 1), schema, commit_log_dir, key_cols
            )
        folder = self.folder(name) if name in INPUTS else self.folder(name).create()
        return FileTopic(
            folder,
            schema,
            "json" if name in _JSON_OUTPUTS else "parquet",
            settings.max_batch_bytes,
        )

    def family(self, name: str) -> FileTopicFamily | kafka.KafkaTopicFamily:
        (schema, routing_col), location, settings = (
            TOPIC_FAMILIES[name],
            self.location(name),
            self.settings,
        )
        if location.startswith(kafka.SCHEME):
            servers, _ = kafka.split_address(location)
            return kafka.KafkaTopicFamily(
                self.spark, servers, routing_col, settings.max_batch_messages
            )
        return FileTopicFamily(
            self.folder(name).create(), schema, routing_col, settings.max_batch_bytes
        )

    def read(self, name: str) -> DataFrame:
        return (
            self.family(name) if name in TOPIC_FAMILIES else self.topic(name)
        ).read()

    def dimension_store(self) -> DimensionStore:
        return DimensionStore(self.folder("dimensions"))

    def seed(self, name: str) -> DataFrame:
        """Return the initial snapshot of a dimension from the input tables."""
        if name in BASE_DIMENSIONS:
            return get_base_dimension(self.read("base_dims"), name)
        return self.read(name)

    def dimension(self, name: str) -> DataFrame:
        """Return the current state of a dimension. Each call refreshes the file listing."""
        return self.seed(name)

    def changes(self) -> Source:
        """Return the database's CDC feed as change envelopes."""
        return TransformedSource(
            self.topic("db_changes"),
            lambda cdc_df: capture_changes(cdc_df, self.settings),
        )

    def pages(self) -> Source:
        return self.topic("page_log")

    def orders(self) -> Source:
        return self.topic("order_info")

    def lines(self) -> Source:
        return self.topic("order_detail")

    def payments(self) -> Source:
        return self.topic("payment_info")

    def actions(self, kind: str) -> Source:
        """Return product actions of the given kind: favourites, cart additions, refunds or comments."""
        return TransformedSource(
            self.topic("product_actions"), lambda df: df.filter(col("kind") == kind)
        )


class LayeredWarehouse(Warehouse):
    """A warehouse that ingests only raw logs and CDC events, with each job reading from its upstream layer."""

    def dimension(self, name: str) -> DataFrame:
        store = self.dimension_store()
        table_name = f"dim_{name}"
        seed_df = self.seed(name)
        return (
            apply_dimension_updates(seed_df, store.table(table_name))
            if table_name in store.layouts()
            else seed_df
        )

    def changes(self) -> Source:
        return self.topic("change_envelopes")

    def pages(self) -> Source:
        return TransformedSource(self.topic("clean_page_log"), page_views)

    def orders(self) -> Source:
        return self._facts("order", schemas.ORDER)

    def lines(self) -> Source:
        return self._facts("line", schemas.ORDER_LINE)

    def payments(self) -> Source:
        return self._facts("payment", schemas.PAYMENT)

    def actions(self, kind: str) -> Source:
        return self._facts(kind, schemas.ACTION)

    def _facts(self, kind: str, schema: StructType) -> Source:
        topic = self.family("facts").member(FACT_TOPICS[kind])
        return TransformedSource(
            topic,
            lambda facts_df: decode_records(
                facts_df.select(*schemas.RAW_LINE.names), schema
            ),
        )
