"""Explicit schemas for the warehouse's inputs, topics and tables. Schema inference is never used.

`seq` is a row's offset in its topic, which defines arrival order. `ts` is event time in epoch
milliseconds. String columns named `*_time`, `stt` and `edt` hold local `yyyy-MM-dd HH:mm:ss`.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(16, 2)
MONEY_TOTAL = DecimalType(26, 2)
ROW_IMAGE = MapType(TEXT, VariantType())
TEXT_FIELDS = MapType(TEXT, TEXT)


def build_schema(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `fields`."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _fields_of_type(data_type: DataType, names: str) -> StructType:
    return build_schema(**dict.fromkeys(names.split(), data_type))


ARRIVAL = build_schema(seq=LONG, ingest_time=TIMESTAMP)
RAW_LINE = build_schema(ARRIVAL, payload=TEXT)

DEVICE = _fields_of_type(TEXT, "mid uid ar ch vc is_new ba md os")
PAGE = build_schema(
    _fields_of_type(TEXT, "page_id last_page_id item item_type"), during_time=LONG
)
START = build_schema(
    build_schema(entry=TEXT),
    _fields_of_type(LONG, "loading_time open_ad_id open_ad_ms open_ad_skip_ms"),
)
DISPLAY = build_schema(item=TEXT, item_type=TEXT, display_type=TEXT, pos_id=LONG)
PAGE_LOG = build_schema(ARRIVAL, DEVICE, PAGE, displays=ArrayType(DISPLAY), ts=LONG)
CLEAN_PAGE = build_schema(PAGE_LOG, verdict=TEXT, payload=TEXT)
CLEAN_START = build_schema(ARRIVAL, DEVICE, START, ts=LONG, payload=TEXT)
CLEAN_DISPLAY = build_schema(
    build_schema(seq=LONG, pos=INT, page_id=TEXT), DISPLAY, payload=TEXT
)
LOG_MESSAGE = build_schema(RAW_LINE, pos=INT, topic=TEXT)
DIRTY_LINE = build_schema(RAW_LINE, verdict=TEXT)
UNIQUE_VISIT = build_schema(PAGE_LOG, dt=TEXT)
DISTINCT_PAGE = build_schema(PAGE_LOG, dt=TEXT, copy_ct=LONG)
BOUNCE = build_schema(PAGE_LOG, outcome=TEXT)
ENTRY_RUN = build_schema(
    run_length=INT, first_seq=LONG, mid=TEXT, first_ts=LONG, last_seq=LONG, last_ts=LONG
)

SEARCH = build_schema(ARRIVAL, mid=TEXT, item=TEXT, ts=LONG)
WORD = build_schema(id=LONG, word=TEXT)

USER_EVENT = build_schema(userID=TEXT, eventTime=TEXT, eventType=TEXT, productID=LONG)
ALLOWLISTED_EVENT = build_schema(
    seq=LONG,
    user_id=TEXT,
    event_time=TEXT,
    event_type=TEXT,
    product_id=LONG,
    user_name=TEXT,
    user_age=INT,
)
TIMED_EVENT = build_schema(
    seq=LONG,
    user_id=TEXT,
    event_time=TEXT,
    event_type=TEXT,
    product_id=LONG,
    event_ms=LONG,
)
POLLED_EVENT = build_schema(
    build_schema(seq=LONG),
    _fields_of_type(TEXT, "user_id poll_dt user_name user_level"),
)

COMMIT = build_schema(seq=LONG, commit_time=TIMESTAMP)
RAW_CHANGE = build_schema(
    COMMIT, _fields_of_type(TEXT, "topic op before_json after_json")
)
ENVELOPE = build_schema(
    COMMIT,
    _fields_of_type(TEXT, "database tableName type"),
    before=ROW_IMAGE,
    after=ROW_IMAGE,
)
CAPTURED_ROW = build_schema(ENVELOPE, phase=TEXT)
RULE_SINK_FIELDS = _fields_of_type(
    TEXT, "sink_type sink_table sink_columns sink_pk sink_extend"
)
RULE_CHANGE = build_schema(
    COMMIT, _fields_of_type(TEXT, "op source_table operate_type"), RULE_SINK_FIELDS
)
REJECTED_RULE = build_schema(RULE_CHANGE, problem=TEXT)
FACT = build_schema(
    RAW_LINE, _fields_of_type(TEXT, "table_name change_type sink_table")
)
ROUTING_AUDIT = build_schema(FACT, route=TEXT, problem=TEXT)

_ORDER_AMOUNTS = _fields_of_type(
    MONEY,
    "total_amount activity_reduce_amount coupon_reduce_amount original_total_amount feight_fee",
)
ORDER = build_schema(
    build_schema(id=LONG, province_id=LONG, order_status=TEXT, user_id=LONG),
    _ORDER_AMOUNTS,
    _fields_of_type(TEXT, "expire_time create_time operate_time"),
)
ORDER_LINE = build_schema(
    build_schema(id=LONG, order_id=LONG, sku_id=LONG, sku_name=TEXT, sku_num=LONG),
    _fields_of_type(
        MONEY,
        "order_price split_total_amount split_activity_amount split_coupon_amount",
    ),
    create_time=TEXT,
)
PAYMENT = build_schema(
    build_schema(id=LONG, order_id=LONG, user_id=LONG, total_amount=MONEY),
    _fields_of_type(TEXT, "subject payment_type create_time callback_time"),
)
ACTION = build_schema(
    _fields_of_type(LONG, "id user_id sku_id order_id sku_num"),
    refund_amount=MONEY,
    appraise=TEXT,
    comment_txt=TEXT,
    create_time=TEXT,
)

USER = build_schema(
    build_schema(id=LONG),
    _fields_of_type(
        TEXT, "login_name user_name user_level gender birthday create_time operate_time"
    ),
)
SKU = build_schema(
    id=LONG, sku_name=TEXT, price=TEXT, spu_id=LONG, tm_id=LONG, category3_id=LONG
)
TRADEMARK = _fields_of_type(TEXT, "id tm_name logo_url")
TRADEMARK_UPDATE = build_schema(build_schema(seq=LONG, is_add=BOOLEAN), TRADEMARK)
PRICE_VERSION = build_schema(
    sku_id=LONG, version_no=INT, price=MONEY, valid_from_ms=LONG, valid_to_ms=LONG
)
BASE_DIM = build_schema(
    build_schema(id=LONG),
    _fields_of_type(TEXT, "dim_table dim_name area_code iso_code iso_3166_2"),
)

PROVINCE = _fields_of_type(
    TEXT, "province_name province_area_code province_iso_code province_3166_2_code"
)
ENRICHED_ORDER_LINE = build_schema(
    build_schema(
        detail_id=LONG, order_id=LONG, sku_id=LONG, order_price=MONEY, sku_num=LONG
    ),
    build_schema(sku_name=TEXT, province_id=LONG, order_status=TEXT, user_id=LONG),
    _ORDER_AMOUNTS,
    _fields_of_type(
        MONEY,
        "split_feight_fee split_activity_amount split_coupon_amount split_total_amount",
    ),
)
LINE_DIMENSIONS = build_schema(
    PROVINCE,
    build_schema(user_age=INT, user_gender=TEXT),
    _fields_of_type(LONG, "spu_id tm_id category3_id"),
    _fields_of_type(TEXT, "spu_name tm_name category3_name"),
)
ORDER_WIDE = build_schema(
    ENRICHED_ORDER_LINE,
    _fields_of_type(
        TEXT, "expire_time create_time operate_time create_date create_hour"
    ),
    LINE_DIMENSIONS,
)
PAYMENT_WIDE = build_schema(
    build_schema(payment_id=LONG),
    _fields_of_type(TEXT, "subject payment_type payment_create_time callback_time"),
    ENRICHED_ORDER_LINE,
    build_schema(order_create_time=TEXT),
    LINE_DIMENSIONS,
)
UNPAID_ORDER = build_schema(
    seq=LONG, order_id=LONG, user_id=LONG, total_amount=MONEY, create_time=TEXT
)

_WINDOW = build_schema(stt=TEXT, edt=TEXT)
VISITOR_STATS = build_schema(
    _WINDOW,
    _fields_of_type(TEXT, "vc ch ar is_new"),
    _fields_of_type(LONG, "uv_ct pv_ct sv_ct uj_ct dur_sum ts"),
)
PRODUCT_MEASURES = build_schema(
    _fields_of_type(LONG, "display_ct click_ct favor_ct cart_ct order_sku_num"),
    order_amount=MONEY_TOTAL,
    order_ct=LONG,
    payment_amount=MONEY_TOTAL,
    paid_order_ct=LONG,
    refund_order_ct=LONG,
    refund_amount=MONEY_TOTAL,
    comment_ct=LONG,
    good_comment_ct=LONG,
)
PRODUCT_STATS = build_schema(
    _WINDOW,
    build_schema(
        sku_id=LONG, sku_name=TEXT, sku_price=MONEY, spu_id=LONG, spu_name=TEXT
    ),
    build_schema(tm_id=LONG, tm_name=TEXT, category3_id=LONG, category3_name=TEXT),
    PRODUCT_MEASURES,
    ts=LONG,
)
PROVINCE_STATS = build_schema(
    _WINDOW,
    build_schema(province_id=LONG),
    PROVINCE,
    order_amount=MONEY_TOTAL,
    order_count=LONG,
    ts=LONG,
)
KEYWORD_STATS = build_schema(
    build_schema(keyword=TEXT, ct=LONG, source=TEXT), _WINDOW, ts=LONG
)

DEVICE_SKETCH = build_schema(dt=TEXT, ch=TEXT, pv_ct=LONG, devices=BinaryType())
RECOMMENDATION = build_schema(user_id=LONG, rank_no=INT, sku_id=LONG, score=DOUBLE)
BOUNCE_SCORE = build_schema(
    seq=LONG, bounced=BOOLEAN, probability=DOUBLE, baseline=DOUBLE
)
PAYMENT_SCORE = build_schema(
    order_id=LONG, paid=BOOLEAN, probability=DOUBLE, baseline=DOUBLE
)
BUYER_SEGMENT = build_schema(
    user_id=LONG, recency_days=INT, order_ct=LONG, order_amount=MONEY_TOTAL, segment=INT
)
