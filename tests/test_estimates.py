"""Approximate results stay within their error bounds, even after the sketches reach capacity."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, floor, lit, spark_partition_id, struct

from tests.support import START_MS, assert_rows_equal, append_input_segment
from tillflow.operators.rows import conform_to_schema
from tillflow.queries import estimates
from tillflow.reports.sketches import (
    estimate_active_devices,
    build_daily_device_sketches,
)
from tillflow.schemas import PAGE_LOG
from tillflow.settings import DAY_MS

ROW_COUNT = 240_000


@pytest.fixture(scope="module")
def views():
    """Generate page views on days 0, 1 and 7, skewed so that one device has a third of the rows."""
    rng = np.random.default_rng(1)
    day = rng.choice([0, 1, 7], ROW_COUNT)
    return pd.DataFrame(
        {
            "day": day,
            "dt": [f"2024-03-{d + 1:02d}" for d in day],
            "ts": START_MS + day * DAY_MS,
            "mid": np.where(
                rng.random(ROW_COUNT) < 1 / 3,
                "",
                rng.integers(0, 150_000, ROW_COUNT).astype(str),
            ),
            "ch": rng.choice(["web", "Web"], ROW_COUNT, p=[0.9995, 0.0005]),
            "sku": rng.zipf(1.2, ROW_COUNT) % 50_000,
            "during_time": rng.lognormal(8, 2, ROW_COUNT).astype("int64") - 50,
        }
    )


@pytest.fixture(scope="module")
def tables(spark, views, tmp_path_factory):
    input_dir = append_input_segment(
        tmp_path_factory.mktemp("views"),
        sku_info=[{"id": n, "category3_id": n % 4 or None} for n in range(9)],
    )
    item = col("sku").cast("string")
    item_type = lit("sku_id")
    displays = array(struct(item, item_type, lit(None), lit(1))).cast(
        PAGE_LOG["displays"].dataType
    )
    pages_df = spark.createDataFrame(views).withColumns(
        {
            "page_id": lit("good_detail"),
            "item": item,
            "item_type": item_type,
            "displays": displays,
        }
    )
    conform_to_schema(pages_df, PAGE_LOG).write.parquet(f"{input_dir}/page_log.parquet")
    return input_dir


def test_active_devices(spark, views, tables):
    rows = estimates.approx_active_devices(spark, tables).collect()
    assert len(rows) == 6
    for row in rows:
        channel_views = views[views.ch == row.ch]
        day_views = channel_views[channel_views.dt == row.dt]
        week_views = channel_views[
            channel_views.day.between(day_views.day.max() - 6, day_views.day.max())
        ]
        assert row.pv_ct == len(day_views)
        assert row.day_devices == pytest.approx(day_views.mid.nunique(), rel=0.03)
        assert row.week_devices == pytest.approx(week_views.mid.nunique(), rel=0.03)

    pages_df = spark.read.parquet(f"{tables}/page_log.parquet")
    doubled_df = estimate_active_devices(
        build_daily_device_sketches(pages_df.union(pages_df).repartition(5), "+08:00")
    )
    assert_rows_equal(doubled_df.withColumn("pv_ct", floor(col("pv_ct") / 2)), rows)


def test_dwell_quantiles(spark, views, tables):
    rows = estimates.approx_dwell_quantiles(spark, tables).collect()
    assert len(rows) == 3
    for row in rows:
        dwell_times = np.sort(
            views.during_time[(views.dt == row.dt) & (views.during_time >= 0)]
        )
        assert row.view_ct == len(dwell_times)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in dwell_times
            assert np.searchsorted(dwell_times, estimate) / len(
                dwell_times
            ) == pytest.approx(quantile, abs=0.002)


def test_hot_products(spark, views, tables):
    actual = {
        (row.dt, row.sku_id): row
        for row in estimates.approx_hot_skus(spark, tables).collect()
    }
    counts = views.groupby(["dt", "sku"]).size()
    totals = views.groupby("dt").size()
    shares = counts / totals
    assert (
        set(shares.index[shares >= 0.01])
        <= set(actual)
        <= set(shares.index[shares >= 0.008])
    )
    for key, row in actual.items():
        assert row.day_total == totals[row.dt]
        assert row.display_ct == pytest.approx(counts[key], abs=0.001 * row.day_total)


def test_category_overlap(spark, views, tables):
    audience = {
        category: set(views.mid[views.sku.isin([category, category + 4])])
        for category in (1, 2, 3)
    }
    rows = (
        estimates.approx_category_overlap(spark, tables)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.task for row in rows}) > 1
    assert sorted(row[:2] for row in rows) == [(1, 2), (1, 3), (2, 3)]
    for row in rows:
        a = audience[row.category_a]
        b = audience[row.category_b]
        assert (row.devices_a, row.devices_b) == pytest.approx(
            (len(a), len(b)), rel=0.03
        )
        assert row.shared_devices == pytest.approx(len(a & b), abs=0.03 * len(a | b))
