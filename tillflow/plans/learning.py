"""Batch jobs that train, save, apply and evaluate models."""

import json
import logging
from dataclasses import asdict

from pyspark.ml import PipelineModel

from tillflow.models import classifier, predictions, recommendations
from tillflow.models.segments import Segmentation, fit_segments
from tillflow.plans.restart import once
from tillflow.reports.buyers import build_buyer_profiles
from tillflow.session import run_concurrently
from tillflow.storage import Folder, materialize
from tillflow.warehouse import Warehouse

_log = logging.getLogger(__name__)


def get_model_folder(house: Warehouse, name: str) -> Folder:
    """Where the model behind the output `name` and its `quality.json` are kept."""
    return house.folder("models") / name


@once
def bounce_prediction(house: Warehouse) -> None:
    """Train a bounce classifier and score entry pages at or after the training cutoff."""
    _train_and_predict(
        house,
        "bounce_scores",
        predictions.build_bounce_task(house.pages().read(), house.settings),
    )


@once
def order_payment_prediction(house: Warehouse) -> None:
    """Train a payment classifier and score orders at or after the training cutoff."""
    orders = house.orders().read()
    payments = house.payments().read()
    task = predictions.build_payment_task(
        orders, payments, house.seed("user_info"), house.settings
    )
    _train_and_predict(house, "payment_scores", task)


@once
def sku_recommendations(house: Warehouse) -> None:
    """Write ten unseen product recommendations per user, based on interactions before the training cutoff."""
    actions = [house.actions(kind).read() for kind in ("favor", "cart")]
    interactions = recommendations.get_first_interactions(
        house.pages().read(), actions, house.settings.time_zone
    )
    train_df, test_df = predictions.split_train_test(
        materialize(interactions), house.settings
    )
    recommender = recommendations.Recommender(train_df)
    output = house.topic("sku_recommendations")

    def write_and_evaluate() -> int:
        output.append(recommender.recommend())
        return recommendations.count_hits(output.read(), test_df)

    hits, baseline_hits, tested_users = run_concurrently(
        house.spark,
        write_and_evaluate,
        lambda: recommendations.count_hits(recommender.most_popular(), test_df),
        test_df.join(train_df, "user_id", "semi").select("user_id").distinct().count,
    )
    _write_quality_report(
        house,
        "sku_recommendations",
        tested_users=tested_users,
        hits=hits,
        baseline_hits=baseline_hits,
    )


@once
def buyer_segments(house: Warehouse) -> None:
    """Cluster buyers into five segments, and save the centroids and scaling parameters."""
    profiles = materialize(build_buyer_profiles(house.orders().read(), house.today()))
    folder = get_model_folder(house, "buyer_segments")
    folder.write_text("segments.json", json.dumps(asdict(fit_segments(profiles))))
    saved_model = Segmentation(**json.loads(folder.read_text("segments.json")))
    house.topic("buyer_segments").append(saved_model.assign(profiles))


def _train_and_predict(
    house: Warehouse, name: str, task: predictions.PredictionTask
) -> None:
    folder = get_model_folder(house, name)
    output = house.topic(name)

    def train_and_save(path: str) -> None:
        classifier.train(
            task.history, task.categories, task.quantities, task.label
        ).save(path)

    folder.publish("model", train_and_save)
    output.append(
        classifier.score(PipelineModel.load((folder / "model").path), task.later)
    )

    scored = output.read()
    row_count, auc, baseline_auc = run_concurrently(
        house.spark,
        scored.count,
        lambda: classifier.area_under_roc(scored, "probability", task.label),
        lambda: classifier.area_under_roc(scored, "baseline", task.label),
    )
    _write_quality_report(
        house, name, scored_rows=row_count, auc=auc, baseline_auc=baseline_auc
    )


def _write_quality_report(house: Warehouse, name: str, **metrics: float) -> None:
    _log.info("%s: %s", name, metrics)
    get_model_folder(house, name).write_text("quality.json", json.dumps(metrics))
