"""Kafka topics, addressed as `kafka://host:port[,host:port]/topic`.

Requires Spark's Kafka connector on the classpath. Spark's Kafka writes are at-least-once, so unlike a
file topic, a Kafka topic may receive a batch twice after a failure. Routed messages therefore carry their
`seq` in a header, which consumers use to deduplicate. Messages are keyed by device or row ID to preserve
per-entity ordering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    get_json_object,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.documents import encode_json
from tillflow.operators.records import with_parsed_json
from tillflow.sources.topics import TransformedSource

SCHEME = "kafka://"

# A position is offset * _MAX_PARTITIONS + partition: unique, and ordered within a partition.
_MAX_PARTITIONS = 1 << 16
# Message key candidates in order of preference: columns for records, JSON paths for raw lines.
_KEY_COLUMNS = ("mid", "order_id", "id", "sku_id")
_KEY_PATHS = ("$.common.mid", "$.id", "$.userID")


def split_address(address: str) -> tuple[str, str]:
    """Split an address into its bootstrap servers and topic name."""
    servers, _, topic = address.removeprefix(SCHEME).partition("/")
    return servers, topic


def decode_messages(df: DataFrame, schema: StructType) -> DataFrame:
    """Decode Kafka messages into records, filling missing positions and arrival times from Kafka metadata.

    For raw lines the message value is used as is. For all other schemas it is parsed as a JSON object.
    """
    header_seq = get(F.filter("headers", lambda header: header["key"] == "seq"), 0)[
        "value"
    ]
    offset_seq = col("offset") * _MAX_PARTITIONS + col("partition")
    df = df.withColumn(
        "position", coalesce(header_seq.cast("string").try_cast("bigint"), offset_seq)
    )
    metadata_columns = {
        "seq": col("position"),
        "ingest_time": col("timestamp"),
        "commit_time": col("timestamp"),
    }
    if schema == schemas.RAW_LINE:
        lines_df = df.withColumns(
            {**metadata_columns, "payload": col("value").cast("string")}
        )
        return lines_df.select(*schema.names)
    json_df = df.select("position", "timestamp", col("value").cast("string"))
    filled_columns = {
        name: coalesce(name, value)
        for name, value in metadata_columns.items()
        if name in schema.names
    }
    parsed_df = with_parsed_json(json_df, schema, "value").filter(
        col("document").isNotNull()
    )
    return (
        parsed_df.select(*json_df.columns, "document.*")
        .withColumns(filled_columns)
        .select(*schema.names)
    )


def encode_messages(df: DataFrame, schema: StructType) -> DataFrame:
    """Encode records as Kafka messages, keyed by entity ID where available."""
    if schema == schemas.RAW_LINE:
        return df.select(_payload_key(), col("payload").alias("value"))
    if "tableName" in schema.names:
        key = concat_ws(
            "/", "tableName", coalesce("after.id", "before.id").cast("string")
        )
    else:
        key = next(
            (col(name) for name in _KEY_COLUMNS if name in schema.names), lit(None)
        )
    return df.select(
        key.cast("string").alias("key"), encode_json(*schema.names).alias("value")
    )


def encode_routed(df: DataFrame, topic_column: str) -> DataFrame:
    """Encode each row's `payload` as a keyed message with a `seq` header, routed by `topic_column`."""
    header = struct(
        lit("seq").alias("key"), col("seq").cast("string").cast("binary").alias("value")
    )
    topic = col(topic_column).alias("topic")
    value = col("payload").alias("value")
    return df.select(topic, _payload_key(), value, array(header).alias("headers"))


def drop_replayed(lines: DataFrame) -> DataFrame:
    """Deduplicate routed lines from redelivered batches. On a stream, the state grows without bound."""
    return (
        lines.withColumn("digest", xxhash64("payload"))
        .dropDuplicates(["seq", "digest"])
        .drop("digest")
    )


def _payload_key() -> Column:
    return coalesce(*(get_json_object("payload", path) for path in _KEY_PATHS)).alias(
        "key"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Streams track offsets in their checkpoint instead of a consumer group."""

    spark: SparkSession
    servers: str
    name: str
    schema: StructType
    max_batch_messages: int | None = None

    def read(self) -> DataFrame:
        return self._load(self.spark.read, "earliest")

    def stream(self, after: str = "") -> DataFrame:
        rate_limit_options = (
            {"maxOffsetsPerTrigger": self.max_batch_messages}
            if self.max_batch_messages
            else {}
        )
        return self._load(
            self.spark.readStream.options(**rate_limit_options), after or "earliest"
        )

    def end(self) -> str:
        return "latest"

    def append(self, df: DataFrame, segment: str = "") -> bool:
        messages_df = encode_messages(df, self.schema).withColumn(
            "topic", lit(self.name)
        )
        _write_messages(messages_df, self.servers)
        return True

    def _load(self, reader, starting_offsets: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
        }
        return decode_messages(
            reader.format("kafka").options(**options).load(), self.schema
        )


@dataclass(frozen=True)
class KafkaTopicFamily:
    """Topics on one cluster. Each row's `payload` is routed to the topic named in its `selector` column."""

    spark: SparkSession
    servers: str
    selector: str
    max_batch_messages: int | None = None

    def member(self, name: str) -> TransformedSource:
        raw_topic = KafkaTopic(
            self.spark, self.servers, name, schemas.RAW_LINE, self.max_batch_messages
        )
        return TransformedSource(raw_topic, drop_replayed)

    def append(self, df: DataFrame, segment: str = "") -> None:
        _write_messages(encode_routed(df, self.selector), self.servers)


def _write_messages(messages_df: DataFrame, servers: str) -> None:
    messages_df.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
