"""Product recommendations based on users' clicks, favourites and cart additions.

A product's score for a user is its overall popularity plus its mean similarity to the products the user
has interacted with. Similarity is based on co-occurrence in a user's consecutive first interactions.
Without co-occurrences, as for a new shop or an atypical user, the ranking falls back to popularity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillflow.functions.numbers import to_integer, total
from tillflow.functions.pages import clicked_sku
from tillflow.functions.times import to_epoch_ms
from tillflow.operators.rows import prepare_for_skew_join, top_per_key, union_all
from tillflow.operators.sequences import running_sum, with_next, with_running_aggregates
from tillflow.storage import materialize

_INTERACTION_KEYS = ["user_id", "sku_id"]

# Minimum support for a product pair: its user count and its share of the product's co-occurrences.
# The share also caps the pairs per product, so scoring stays linear in the number of interactions.
_MIN_LINK_USERS, _MIN_LINK_SHARE = 2, 0.01
# Added to a product's co-occurrence total to shrink similarities with little support.
_SIMILARITY_SHRINKAGE = 20
# The top popularity ranks are hot join keys shared by nearly every user, so they are salted to avoid skew.
_HOT_PLACES, _LANES = 128, 64
# User rows are tiny but explode into many candidates, so partitions are sized by a candidate bound, not by bytes.
_CANDIDATES_PER_TASK = 2_000_000


def get_first_interactions(
    pages: DataFrame, action_dfs: Sequence[DataFrame], time_zone: str
) -> DataFrame:
    """Return one row per user and product with the `ts` of the earliest click or action."""
    clicks = pages.select(
        to_integer(col("uid")).alias("user_id"), clicked_sku().alias("sku_id"), "ts"
    )
    actions = (
        df.select(
            *_INTERACTION_KEYS, to_epoch_ms(col("create_time"), time_zone).alias("ts")
        )
        for df in action_dfs
    )
    return (
        union_all([clicks, *actions])
        .dropna()
        .groupBy(*_INTERACTION_KEYS)
        .agg(F.min("ts").alias("ts"))
    )


class Recommender:
    """Recommends unseen products based on first interactions, which should already be materialized."""

    def __init__(self, interactions: DataFrame, top_k: int = 10):
        self._touches = interactions
        self._places = top_k
        self._users = prepare_for_skew_join(
            interactions.groupBy("user_id").agg(count("*").alias("touch_ct"))
        )
        counts = interactions.groupBy("sku_id").agg((-count("*")).alias("minus_users"))
        keyed_counts = materialize(counts.withColumn("shop", lit(0)))
        ranked = with_running_aggregates(
            keyed_counts, ["shop"], ["minus_users", "sku_id"], place=running_sum(lit(1))
        )
        self._touch_count = interactions.count()
        popularity = -col("minus_users") / max(self._touch_count, 1)
        self._popular = materialize(
            ranked.select("sku_id", "place", popularity.alias("popularity"))
        )

    def recommend(self) -> DataFrame:
        """Return each user's top unseen products. This is exact, as products with no affinity score by popularity."""
        similar_candidates = (
            self._touches.join(prepare_for_skew_join(self._links()), "sku_id")
            .join(self._users, "user_id")
            .select(
                "user_id",
                col("linked_sku").alias("sku_id"),
                (col("strength") / col("touch_ct")).alias("affinity"),
            )
        )
        candidates = union_all([similar_candidates, self._popular_candidates()])
        return self._rank(
            candidates.groupBy(*_INTERACTION_KEYS).agg(
                total("affinity").alias("affinity")
            )
        )

    def most_popular(self) -> DataFrame:
        """Return the most popular unseen products for each user, as a baseline."""
        return self._rank(self._popular_candidates().withColumn("affinity", lit(0.0)))

    def _links(self) -> DataFrame:
        sku = col("sku_id")
        linked_sku = col("linked_sku")
        transitions = with_next(
            self._touches, ["user_id"], ["ts", "sku_id"], linked_sku=sku
        ).dropna()
        symmetric_pairs = array(
            struct(sku, linked_sku),
            struct(linked_sku.alias("sku_id"), sku.alias("linked_sku")),
        )
        pair_counts = materialize(
            transitions.select(inline(symmetric_pairs)).groupBy(sku, linked_sku).count()
        )
        sku_totals = pair_counts.groupBy(sku).agg(F.sum("count").alias("link_ct"))
        user_count = col("count")
        total_count = col("link_ct")
        return (
            pair_counts.join(prepare_for_skew_join(sku_totals), "sku_id")
            .filter(
                (user_count >= _MIN_LINK_USERS)
                & (user_count >= _MIN_LINK_SHARE * total_count)
            )
            .select(
                sku,
                linked_sku,
                (user_count / (total_count + _SIMILARITY_SHRINKAGE)).alias("strength"),
            )
        )

    def _popular_candidates(self) -> DataFrame:
        """Return enough popular products per user that `top_k` remain after excluding those already seen."""
        ranks = sequence(lit(1).cast("bigint"), col("touch_ct") + self._places)
        parallelism = self._users.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism,
            self._touch_count * (1 + self._places) // _CANDIDATES_PER_TASK + 1,
        )
        user_ranks = self._users.repartition(num_partitions, "user_id").select(
            "user_id", explode(ranks).alias("place")
        )
        num_salts = when(col("place") <= _HOT_PLACES, _LANES).otherwise(1)
        salted_products = self._popular.withColumn(
            "lane", explode(sequence(lit(0), num_salts - 1))
        )
        salted_user_ranks = user_ranks.withColumn(
            "lane", pmod(F.hash("user_id"), num_salts)
        )
        return salted_user_ranks.join(salted_products, ["place", "lane"]).select(
            *_INTERACTION_KEYS
        )

    def _rank(self, candidates: DataFrame) -> DataFrame:
        scored = (
            candidates.join(self._touches, _INTERACTION_KEYS, "anti")
            .join(self._popular, "sku_id")
            .select(
                *_INTERACTION_KEYS, (col("popularity") + col("affinity")).alias("score")
            )
        )
        ranked = top_per_key(
            scored, ["user_id"], [desc("score"), "sku_id"], self._places, "rank_no"
        )
        return ranked.select("user_id", "rank_no", "sku_id", "score")


def count_hits(recommendations: DataFrame, test_interactions: DataFrame) -> int:
    """Count the users who later interacted with a product recommended to them."""
    return (
        test_interactions.join(recommendations, _INTERACTION_KEYS, "semi")
        .select("user_id")
        .distinct()
        .count()
    )
