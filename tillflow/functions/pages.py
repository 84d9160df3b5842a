"""Column expressions that classify page views as entries, product clicks, impressions or searches."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, regexp_extract_all, when

from tillflow.functions.numbers import to_integer


def is_entry() -> Column:
    """Return whether the page view starts a session, i.e. has no previous page."""
    last_page_id = col("last_page_id")
    return last_page_id.isNull() | (last_page_id == "")


def clicked_sku() -> Column:
    """Return the SKU ID of a product detail page, or null for other pages."""
    is_product_page = (col("page_id") == "good_detail") & (col("item_type") == "sku_id")
    return when(is_product_page, to_integer(col("item")))


def displayed_sku(display: Column) -> Column:
    """Return the SKU ID of a `displays` element, or null for non-product impressions."""
    return when(display["item_type"] == "sku_id", to_integer(display["item"]))


def is_search() -> Column:
    """Return whether this is a search results page, in which case `item` holds the query."""
    return (col("page_id") == "good_list") & (col("item_type") == "keyword")


def keywords(text: Column | str) -> Column:
    """Split text into lowercase Unicode alphanumeric tokens, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
