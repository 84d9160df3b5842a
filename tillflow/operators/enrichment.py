"""Enrichment of facts with the current rows of the user, province and product dimensions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillflow.functions.numbers import try_cast_strict, to_amount, to_integer
from tillflow.functions.times import age_years
from tillflow.operators.joins import lookup
from tillflow.operators.rows import prepare_for_skew_join, union_all

DimensionLoader = Callable[[str], DataFrame]
"""Loads the current rows of a dimension by name, such as `sku_info`."""

# Small dimensions that share one seed table, mapped to their name columns.
BASE_DIMENSIONS = {
    "base_province": "name",
    "spu_info": "spu_name",
    "base_trademark": "tm_name",
    "base_category3": "name",
}
# Large, growing dimensions, mapped to their foreign key columns in the fact tables.
_LARGE_DIMENSION_KEYS = {"user_info": "user_id", "sku_info": "sku_id"}


def get_base_dimension(base_dims: DataFrame, name: str) -> DataFrame:
    """Extract one small dimension from the shared seed table."""
    dimension_df = base_dims.filter(col("dim_table") == name).drop("dim_table")
    return dimension_df.withColumnRenamed("dim_name", BASE_DIMENSIONS[name])


def apply_dimension_updates(seed: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert string-typed updates into a typed seed table by `id`. Null updates keep the seed value."""
    if "id" not in updates.columns:
        return seed
    agg_exprs, update_cols = [], []
    for field in seed.drop("id").schema:
        value = F.max(field.name)
        if field.name in updates.columns:
            update_cols.append(col(field.name).alias(f"_stored_{field.name}"))
            update_value = F.max(f"_stored_{field.name}")
            value = when(
                update_value.isNotNull(), try_cast_strict(update_value, field.dataType)
            ).otherwise(value)
        agg_exprs.append(value.alias(field.name))
    valid_updates = updates.select(
        to_integer(col("id")).alias("id"), *update_cols
    ).filter(col("id").isNotNull())
    return prepare_for_skew_join(
        union_all([seed, valid_updates]).groupBy("id").agg(*agg_exprs)
    )


def prune_dimensions(
    facts: DataFrame, load_dimension: DimensionLoader
) -> DimensionLoader:
    """Return a loader that prunes large dimensions to the join keys in `facts`, which should be cached.

    Without pruning, enriching one small batch would shuffle every user and every product.
    """

    def load_pruned_dimension(name: str) -> DataFrame:
        if name not in _LARGE_DIMENSION_KEYS:
            return load_dimension(name)
        join_keys = facts.select(
            col(_LARGE_DIMENSION_KEYS[name]).alias("id")
        ).distinct()
        return prepare_for_skew_join(load_dimension(name).join(join_keys, "id", "semi"))

    return load_pruned_dimension


def enrich_user(facts: DataFrame, users: DataFrame, as_of: Column) -> DataFrame:
    """Add the user's gender and age on the date `as_of`, joining on `user_id`."""
    columns = {"user_gender": "gender", "user_age": age_years(col("birthday"), as_of)}
    return lookup(facts, users, "user_id", columns)


def enrich_province(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add the province name, area code and ISO codes, joining on `province_id`."""
    columns = {
        "province_name": "name",
        "province_area_code": "area_code",
        "province_iso_code": "iso_code",
        "province_3166_2_code": "iso_3166_2",
    }
    return lookup(facts, provinces, "province_id", columns)


def enrich_hierarchy(facts: DataFrame, skus: DataFrame) -> DataFrame:
    """Add the SPU, trademark and category ids, joining on `sku_id`."""
    return lookup(
        facts,
        skus,
        "sku_id",
        {name: name for name in ("spu_id", "tm_id", "category3_id")},
    )


def enrich_spu(df: DataFrame, spus: DataFrame) -> DataFrame:
    """Add the SPU (product family) name, joining on `spu_id`."""
    return lookup(df, spus, "spu_id", {"spu_name": "spu_name"})


def enrich_trademark(df: DataFrame, trademarks: DataFrame) -> DataFrame:
    """Add the trademark name, joining on `tm_id`."""
    return lookup(df, trademarks, "tm_id", {"tm_name": "tm_name"})


def enrich_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category name, joining on `category3_id`."""
    return lookup(df, categories, "category3_id", {"category3_name": "name"})


def enrich_sku(facts: DataFrame, load_dimension: DimensionLoader) -> DataFrame:
    """Add the product name, list price, SPU, trademark and category, joining on `sku_id`.

    A matched product's name overwrites the fact's `sku_name`, even when it is null. The SPU, trademark and
    category names are joined to the products first, so the facts go through one join rather than four.
    """
    catalog = enrich_spu(load_dimension("sku_info"), load_dimension("spu_info"))
    catalog = enrich_trademark(catalog, load_dimension("base_trademark"))
    catalog = enrich_category(catalog, load_dimension("base_category3"))
    passthrough_cols = (
        "spu_id",
        "spu_name",
        "tm_id",
        "tm_name",
        "category3_id",
        "category3_name",
    )
    columns = {
        **{name: name for name in passthrough_cols},
        "sku_price": to_amount(col("price")),
        "_listed_name": "sku_name",
        "_listed": lit(True),
    }
    fallback_name = col("sku_name") if "sku_name" in facts.columns else lit(None)
    return (
        lookup(facts, catalog, "sku_id", columns)
        .withColumn(
            "sku_name",
            when(col("_listed"), col("_listed_name")).otherwise(fallback_name),
        )
        .drop("_listed", "_listed_name")
    )
