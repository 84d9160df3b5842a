"""Graph reports on the page log: device identity resolution and product PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from tillflow.functions.pages import clicked_sku
from tillflow.operators.graphs import connected_components, page_rank
from tillflow.operators.rows import prepare_for_skew_join
from tillflow.operators.sequences import with_next
from tillflow.operators.visits import PAGE_ORDER
from tillflow.settings import MINUTE_MS
from tillflow.storage import materialize


def resolve_identities(pages: DataFrame) -> DataFrame:
    """Map each device to its connected component of devices linked by shared accounts."""
    logins = materialize(
        pages.select("mid", nullif("uid", lit("")).alias("uid")).distinct()
    )
    # Represent each account by one anchor device, so the graph contains only device nodes.
    accounts = logins.dropna().groupBy("uid").agg(F.min("mid").alias("anchor"))
    edges = logins.join(prepare_for_skew_join(accounts), "uid").select(
        col("mid").alias("a"), col("anchor").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "mid")

    anchors = accounts.select(col("anchor").alias("mid"), "uid")
    devices = (
        logins.select("mid")
        .unionByName(anchors, allowMissingColumns=True)
        .groupBy("mid")
        .agg(count("uid").alias("account_ct"))
        .join(components, "mid", "left")
        .withColumn("component", coalesce("component", "mid"))
        .transform(materialize)
    )
    component_stats = devices.groupBy("component").agg(
        F.min("mid").alias("group_mid"),
        count("*").alias("device_ct"),
        F.sum("account_ct").alias("user_ct"),
    )
    return devices.join(prepare_for_skew_join(component_stats), "component").select(
        "mid", "group_mid", "device_ct", "user_ct"
    )


def compute_sku_page_rank(
    pages: DataFrame,
    max_gap_ms: int = 30 * MINUTE_MS,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank of each clicked product from transitions between product pages."""
    sku = col("sku_id")
    clicks = pages.select("mid", *PAGE_ORDER, clicked_sku().alias("sku_id")).filter(
        sku.isNotNull()
    )
    edges = (
        with_next(clicks, ["mid"], PAGE_ORDER, target=sku, next_ts=col("ts"))
        .filter((col("target") != sku) & (col("next_ts") - col("ts") < max_gap_ms))
        .groupBy(sku.alias("source"), "target")
        .agg(count("*").alias("weight"))
    )
    nodes = clicks.groupBy(sku.alias("node")).agg(count("*").alias("click_ct"))
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "sku_id"
    )
