"""Evaluate models against simple baselines on held-out days, and check that they handle edge cases."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    assert_rows_equal,
    make_click_event,
    data_dir,
    append_input_segment,
    fact,
    page,
)
from tillflow.models.forecast import forecast_orders
from tillflow.models.recommendations import Recommender
from tillflow.plans import learning
from tillflow.queries import learning as queries
from tillflow.queries.shared import open_warehouse
from tillflow.storage import materialize

DAY_SECONDS = 86_400


@pytest.fixture(scope="module")
def house(spark):
    return open_warehouse(spark, data_dir("sf0.1"))


def quality(wh, model_name):
    return json.loads(
        learning.get_model_folder(wh, model_name).read_text("quality.json")
    )


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    "job, output, label",
    [
        (learning.bounce_prediction, "bounce_scores", "bounced"),
        (learning.order_payment_prediction, "payment_scores", "paid"),
    ],
)
def test_classifiers_beat_baseline_and_report_correct_auc(house, job, output, label):
    job(house)
    predictions = house.read(output).toPandas()
    metrics = quality(house, output)
    assert predictions.probability.between(0, 1).all()
    assert metrics["auc"] == pytest.approx(
        roc_auc(predictions.probability, predictions[label])
    )
    assert metrics["baseline_auc"] == pytest.approx(
        roc_auc(predictions.baseline, predictions[label])
    )
    assert metrics["auc"] > metrics["baseline_auc"] + 0.02


def test_scores_null_and_unseen_values_after_single_class_training(spark, tmp_path):
    pages = [
        page(1, 0, entry=True, ch="web"),
        page(2, 4 * DAY_SECONDS, entry=True, ch="new"),
        page(3, 4 * DAY_SECONDS + 1),
    ]
    predictions = queries.bounce_prediction(
        spark,
        append_input_segment(
            tmp_path, page_log=[*pages, page(4, 5 * DAY_SECONDS, entry=True)]
        ),
    ).collect()
    assert sorted(row[:2] for row in predictions) == [(2, False), (4, True)]
    assert all(0 < row.probability < 1 for row in predictions)


def test_recommendations_beat_popularity_baseline(house):
    learning.sku_recommendations(house)
    metrics = quality(house, "sku_recommendations")
    assert metrics["tested_users"] > metrics["hits"] > metrics["baseline_hits"] > 0
    per_user = (
        house.read("sku_recommendations")
        .toPandas()
        .sort_values("rank_no")
        .groupby("user_id")
    )
    assert (per_user.sku_id.nunique() == 10).all() and (
        per_user.score.diff().dropna() <= 0
    ).all()


def test_recommends_only_training_set_products_unseen_by_user(spark, tmp_path):
    clicks = [
        ("1", 10, 0),
        ("1", 20, 1),
        ("1", 30, 2),
        ("2", 10, 0),
        ("3", 40, 4 * DAY_SECONDS),
        ("guest", 50, 0),
    ]
    pages = [
        make_click_event(seq, seconds, sku, uid=uid)
        for seq, (uid, sku, seconds) in enumerate(clicks)
    ]
    actions = [
        fact(1, 0, kind="cart", user_id=4, sku_id=30),
        fact(2, 0, kind="favor", user_id=5, sku_id=9, create_time=""),
    ]
    result_df = queries.sku_recommendations(
        spark, append_input_segment(tmp_path, page_log=pages, product_actions=actions)
    )
    assert_rows_equal(
        result_df.drop("score"), [(2, 1, 30), (2, 2, 20), (4, 1, 10), (4, 2, 20)]
    )


def test_popular_candidates_are_distributed_across_partitions(spark):
    interactions_df = materialize(
        spark.range(3000).selectExpr("id AS user_id", "id % 20 AS sku_id", "id AS ts")
    )
    candidates_df = Recommender(interactions_df)._popular_candidates()
    partition_sizes = [
        size
        for _, size in candidates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 33_000 and max(partition_sizes) < 16_500


def test_segments_have_lower_inertia_than_spend_quintiles(house):
    learning.buyer_segments(house)
    buyers = (
        house.read("buyer_segments")
        .toPandas()
        .sort_values(["order_amount", "user_id"], ignore_index=True)
    )
    features = np.log1p(
        buyers[["recency_days", "order_ct", "order_amount"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(buyers.segment).mean()
    nearest = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest == buyers.segment).mean() > 0.99
    assert compute_inertia(buyers.segment) < compute_inertia(
        pd.Series(buyers.index * 5 // len(buyers))
    )
    saved_model = json.loads(
        learning.get_model_folder(house, "buyer_segments").read_text("segments.json")
    )
    assert np.allclose(saved_model["centres"], centroids, atol=0.01)


def test_buyers_with_identical_features_share_segment_in_small_dataset(spark, tmp_path):
    orders = [
        fact(user, 0, user_id=user, total_amount=amount)
        for user, amount in enumerate(["5", "5", "-3", None])
    ]
    segments = dict(
        queries.buyer_segments(spark, append_input_segment(tmp_path, order_info=orders))
        .select("user_id", "segment")
        .collect()
    )
    assert segments == {0: 1, 1: 1, 2: 0, 3: 0}


def test_forecast_beats_hourly_mean_baseline_without_data_leakage(house):
    orders_df = house.read("order_info")
    forecast_df = forecast_orders(orders_df, house.settings)
    hourly = forecast_df.toPandas()
    assert (hourly.groupby("province_id").size() == 72).all()

    deduped = (
        orders_df.toPandas()
        .sort_values("seq")
        .drop_duplicates("id")
        .dropna(subset="province_id")
    )
    created = pd.to_datetime(
        deduped.create_time, format="%Y-%m-%d %H:%M:%S", errors="coerce"
    )
    is_train = created < house.settings.training_cut
    means = (
        deduped[is_train].groupby(["province_id", created[is_train].dt.hour]).size()
        / created[is_train].dt.date.nunique()
    )
    baseline = [
        means.get((province, int(stt[11:13])), 0)
        for province, stt in zip(hourly.province_id, hourly.stt)
    ]
    assert hourly.order_ct.sum() == (created >= house.settings.training_cut).sum()
    assert ((hourly.forecast - hourly.order_ct) ** 2).mean() < (
        (baseline - hourly.order_ct) ** 2
    ).mean()

    train_only_forecast_df = forecast_orders(
        orders_df.filter(col("id").isin(deduped.id[is_train].tolist())), house.settings
    )
    assert_rows_equal(
        train_only_forecast_df.drop("order_ct"), forecast_df.drop("order_ct")
    )


def test_single_order_produces_finite_forecast(spark, tmp_path):
    orders = [
        fact(1, DAY_SECONDS + 5, province_id=3),
        fact(2, 4 * DAY_SECONDS, province_id=8),
        fact(3, 0),
    ]
    rows = queries.province_order_forecast(
        spark, append_input_segment(tmp_path, order_info=orders)
    ).collect()
    assert len(rows) == 72 and math.isclose(sum(row.forecast for row in rows), 3)
