"""Codes used by the shop's apps and database."""

# Order status codes, in lifecycle order.
ORDER_STATUSES = {
    "unpaid": "1001",
    "paid": "1002",
    "cancelled": "1003",
    "finished": "1004",
    "refunding": "1005",
    "refunded": "1006",
}

# Rating code for a positive review.
POSITIVE_REVIEW = "1201"

# Maps CDC operation codes to change types.
CHANGE_TYPES = {"c": "insert", "u": "update", "d": "delete", "r": "read"}

# Routing rule sink_type values for fact topics and dimension tables.
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"

# Source labels for keyword statistics.
SEARCH_SOURCE = "SEARCH"
CLICK_SOURCE = "CLICK"
CART_SOURCE = "CART"
ORDER_SOURCE = "ORDER"
