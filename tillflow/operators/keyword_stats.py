"""Windowed keyword statistics from search queries and product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from tillflow import codes, schemas
from tillflow.functions.pages import is_search, keywords
from tillflow.operators.rows import unpivot_columns
from tillflow.operators.windows import aggregate_tumbling_windows, with_window_bounds
from tillflow.settings import Settings

_PRODUCT_SOURCES = {
    codes.CLICK_SOURCE: "click_ct",
    codes.CART_SOURCE: "cart_ct",
    codes.ORDER_SOURCE: "order_ct",
}


def extract_search_keywords(pages: DataFrame) -> DataFrame:
    """Return one row per `keyword` occurrence in a search, with the search's `mid` and `ts`."""
    return explode_keywords(pages.filter(is_search()))


def explode_keywords(searches: DataFrame) -> DataFrame:
    """Tokenize the search query in `item` into one row per `keyword` occurrence."""
    return searches.select("mid", "ts", explode(keywords("item")).alias("keyword"))


def aggregate_keywords(occurrences: DataFrame, settings: Settings) -> DataFrame:
    """Count search keywords per window; `ts` is the timestamp of the earliest search counted."""
    aggregations = [count("*").alias("ct"), F.min("ts").alias("ts")]
    window_counts = aggregate_tumbling_windows(
        occurrences, ["keyword"], aggregations, settings.window_ms
    )
    return _to_keyword_stats(
        window_counts.withColumn("source", lit(codes.SEARCH_SOURCE)), settings
    )


def aggregate_product_keywords(
    product_totals: DataFrame, skus: DataFrame, settings: Settings
) -> DataFrame:
    """Attribute each product's clicks, cart additions and orders to the keywords in its name, per window."""
    measures_by_source = {
        source: col(measure) for source, measure in _PRODUCT_SOURCES.items()
    }
    sku_keywords = skus.select(
        col("id").alias("sku_id"), keywords("sku_name").alias("words")
    )
    window_counts = (
        product_totals.select(
            "sku_id", "window_ms", unpivot_columns("source", "ct", measures_by_source)
        )
        .filter(col("ct") > 0)
        .join(sku_keywords, "sku_id")
        .withColumn("keyword", explode("words"))
        .groupBy("window_ms", "keyword", "source")
        .agg(F.sum("ct").alias("ct"))
    )
    return _to_keyword_stats(window_counts.withColumn("ts", col("window_ms")), settings)


def _to_keyword_stats(window_counts: DataFrame, settings: Settings) -> DataFrame:
    with_bounds = with_window_bounds(
        window_counts, settings.window_ms, settings.time_zone
    )
    return with_bounds.select(*schemas.KEYWORD_STATS.names)
