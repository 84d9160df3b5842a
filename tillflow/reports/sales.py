"""Sales reports by product, buyer and channel. `sales` holds orders joined to their lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    sha2,
    struct,
    when,
)

from tillflow.codes import POSITIVE_REVIEW
from tillflow.functions.numbers import money_total, safe_divide, total
from tillflow.functions.pages import is_entry
from tillflow.functions.times import extract_date, is_valid_time, to_epoch_ms
from tillflow.operators.enrichment import (
    DimensionLoader,
    enrich_hierarchy,
    enrich_spu,
    enrich_user,
)
from tillflow.operators.joins import as_of_join
from tillflow.operators.orders import deduplicate_with_date
from tillflow.operators.product_stats import product_totals
from tillflow.operators.rows import (
    first_per_key,
    unpivot_columns,
    top_per_key,
    union_all,
)
from tillflow.schemas import MONEY_TOTAL
from tillflow.settings import DAY_MS
from tillflow.storage import materialize

# Leaderboard name -> (key column, dimension table, display name column).
_LEADERBOARDS = {
    "sku": ("sku_id", "sku_info", "sku_name"),
    "spu": ("spu_id", "spu_info", "spu_name"),
    "trademark": ("tm_id", "base_trademark", "tm_name"),
    "category": ("category3_id", "base_category3", "name"),
    "province": ("province_id", "base_province", "name"),
}
_HIERARCHY = ("category3_id", "tm_id", "spu_id")


def attribute_orders_to_channels(
    orders: DataFrame, pages: DataFrame, time_zone: str, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Attribute each order to its user's latest entry page, on any device, in the lookback window."""
    unique_orders = materialize(
        deduplicate_with_date(orders).select(
            "seq",
            col("id").alias("order_id"),
            "user_id",
            "total_amount",
            col("user_id").cast("string").alias("uid"),
            to_epoch_ms(col("create_time"), time_zone).alias("ts"),
        )
    )
    entries = pages.filter(is_entry() & (col("uid") != ""))
    entry_history = entries.withColumn("entry", struct("ts", "seq", "mid", "ch"))
    entry = when(col("ts") - col("entry.ts") <= lookback_ms, col("entry"))
    return as_of_join(unique_orders, entry_history, "uid", "ts", "entry").select(
        "order_id",
        "user_id",
        "total_amount",
        entry["seq"].alias("entry_seq"),
        entry["mid"].alias("mid"),
        entry["ch"].alias("ch"),
        (col("ts") - entry["ts"]).alias("lag_ms"),
    )


def compute_daily_revenue(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Aggregate orders, buyers, revenue, payments and refunds per day, with cumulative revenue."""
    daily_buyer_totals = (
        deduplicate_with_date(orders)
        .groupBy("user_id", "dt")
        .agg(count("*").alias("order_ct"), F.sum("total_amount").alias("order_amount"))
    )
    is_first_order_date = col("dt") == F.min("dt").over(Window.partitionBy("user_id"))
    valid_refunds = refunds.filter(is_valid_time(col("create_time"))).distinct()
    facts = [
        daily_buyer_totals.withColumn(
            "new_buyer", when(is_first_order_date, col("user_id"))
        ),
        deduplicate_with_date(payments).select(
            "dt", col("total_amount").alias("paid_amount")
        ),
        valid_refunds.select(extract_date("create_time").alias("dt"), "refund_amount"),
    ]
    daily_totals = (
        union_all(facts)
        .groupBy("dt")
        .agg(
            total("order_ct").alias("order_ct"),
            count("user_id").alias("buyer_ct"),
            count("new_buyer").alias("new_buyer_ct"),
            *(
                money_total(name).alias(name)
                for name in ("order_amount", "paid_amount", "refund_amount")
            ),
        )
    )
    # The unpartitioned window is safe because its input has only one row per day.
    running_total = F.sum("order_amount").over(Window.orderBy("dt"))
    return daily_totals.withColumn(
        "running_order_amount", running_total.cast(MONEY_TOTAL)
    )


def roll_up_product_hierarchy(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Roll up daily sales: total (level 0), category (1), trademark (2) and SPU (3)."""
    lines = enrich_hierarchy(sales, skus).withColumnRenamed("create_date", "dt")
    grouping_sets = [
        ["dt", *_HIERARCHY[:depth]] for depth in range(len(_HIERARCHY) + 1)
    ]
    rollup = lines.groupingSets(grouping_sets, "dt", *_HIERARCHY).agg(
        (len(_HIERARCHY) - bit_count(grouping_id())).alias("level_no"),
        total("sku_num").alias("sku_num"),
        money_total("split_total_amount").alias("order_amount"),
        count_distinct("order_id").alias("order_ct"),
        count_distinct("user_id").alias("buyer_ct"),
    )
    return rollup.select(
        "dt", "level_no", *_HIERARCHY, "sku_num", "order_amount", "order_ct", "buyer_ct"
    )


def rank_daily_top_sellers(
    sales: DataFrame, load_dimension: DimensionLoader, top_n: int = 10
) -> DataFrame:
    """Rank each day's top SKUs, SPUs, trademarks, categories and provinces by revenue."""
    key_columns = {board: col(key) for board, (key, _, _) in _LEADERBOARDS.items()}
    member_totals = materialize(
        enrich_hierarchy(sales, load_dimension("sku_info"))
        .select(
            "create_date",
            "order_id",
            "split_total_amount",
            unpivot_columns("board", "member_id", key_columns),
        )
        .groupBy(col("create_date").alias("dt"), "board", "member_id")
        .agg(
            money_total("split_total_amount").alias("order_amount"),
            count_distinct("order_id").alias("order_ct"),
        )
    )
    # Any single leaderboard sums to the daily total as long as its null member is included.
    daily_totals = (
        member_totals.filter(col("board") == "province")
        .groupBy("dt")
        .agg(F.sum("order_amount").alias("day_amount"))
    )
    member_names = union_all(
        load_dimension(table).select(
            lit(board).alias("board"),
            col("id").alias("member_id"),
            col(name_column).alias("member_name"),
        )
        for board, (_, table, name_column) in _LEADERBOARDS.items()
    )
    non_null_members = member_totals.filter(col("member_id").isNotNull())
    ranked = top_per_key(
        non_null_members,
        ["dt", "board"],
        [desc("order_amount"), "member_id"],
        top_n,
        "rank_no",
    )
    return (
        ranked.join(daily_totals, "dt")
        .join(member_names, ["board", "member_id"], "left")
        .select(
            "dt",
            "board",
            "rank_no",
            "member_id",
            "member_name",
            "order_amount",
            "order_ct",
            safe_divide("order_amount", "day_amount").alias("day_share"),
        )
    )


def compute_sku_conversion(measures: Sequence[DataFrame]) -> DataFrame:
    """Compute each SKU's overall conversion funnel: impression, click, cart, order and payment."""
    return product_totals(measures, window_ms=None).select(
        "sku_id",
        "display_ct",
        "click_ct",
        "cart_ct",
        "order_ct",
        "paid_order_ct",
        safe_divide("click_ct", "display_ct").alias("click_rate"),
        safe_divide("cart_ct", "click_ct").alias("cart_rate"),
        safe_divide("order_ct", "click_ct").alias("order_rate"),
        safe_divide("paid_order_ct", "order_ct").alias("paid_rate"),
    )


def compute_spu_satisfaction(
    lines: DataFrame,
    refunds: DataFrame,
    comments: DataFrame,
    load_dimension: DimensionLoader,
) -> DataFrame:
    """Compute the order refund rate and positive review rate of each SPU (product family)."""
    distinct_comments = comments.withColumn(
        "comment_txt", sha2("comment_txt", 256)
    ).distinct()
    events = [
        first_per_key(lines, "id").select("sku_id", "order_id", "split_total_amount"),
        refunds.distinct().select(
            "sku_id", col("order_id").alias("refunded_order"), "refund_amount"
        ),
        distinct_comments.select(
            "sku_id", col("appraise").eqNullSafe(POSITIVE_REVIEW).alias("is_good")
        ),
    ]
    measures = {
        "order_ct": count_distinct("order_id"),
        "order_amount": money_total("split_total_amount"),
        "refund_order_ct": count_distinct("refunded_order"),
        "refund_amount": money_total("refund_amount"),
        "comment_ct": count("is_good"),
        "good_comment_ct": count_if("is_good"),
    }
    spu_totals = (
        enrich_hierarchy(union_all(events), load_dimension("sku_info"))
        .filter(col("spu_id").isNotNull())
        .groupBy("spu_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return enrich_spu(spu_totals, load_dimension("spu_info")).select(
        "spu_id",
        "spu_name",
        *measures,
        safe_divide("refund_order_ct", "order_ct").alias("refund_rate"),
        safe_divide("good_comment_ct", "comment_ct").alias("good_rate"),
    )


def aggregate_buyer_demographics(
    sales: DataFrame, load_dimension: DimensionLoader, as_of: Column
) -> DataFrame:
    """Aggregate sales and discounts by category, buyer gender and ten-year age band."""
    lines = enrich_user(
        enrich_hierarchy(sales, load_dimension("sku_info")),
        load_dimension("user_info"),
        as_of,
    )
    age = col("user_age")
    discount = total("split_activity_amount") + total("split_coupon_amount")
    return (
        lines.groupBy(
            "category3_id",
            "user_gender",
            when(age >= 0, age - age % 10).alias("age_band"),
        )
        .agg(
            count_distinct("user_id").alias("buyer_ct"),
            count_distinct("order_id").alias("order_ct"),
            money_total("split_total_amount").alias("order_amount"),
            discount.cast(MONEY_TOTAL).alias("discount_amount"),
        )
        .withColumn(
            "category_amount",
            F.sum("order_amount").over(Window.partitionBy("category3_id")),
        )
        .withColumn("category_share", safe_divide("order_amount", "category_amount"))
        .drop("category_amount")
    )
