"""Logistic regression on raw columns, shared by the prediction jobs."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.operators.rows import fit_quantile_bucketizer, union_all
from tillflow.storage import materialize

_HASHED_FEATURES = 1 << 14
# L2 regularization strength, expressed as an equivalent number of training examples.
_NUM_HASH_FEATURES = 4.0


def train(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    label_col: str,
) -> PipelineModel:
    """Train a classifier for the boolean `label_col` on categorical and non-null numeric columns.

    Categorical features are hashed, so no vocabulary is needed and null or unseen values contribute
    nothing. Numeric features are converted to percentiles so outliers cannot distort the fit. Duplicate
    examples are aggregated into one weighted row before training.
    """
    stages = []
    percentile_cols = [f"{name}_percentile" for name in numeric_cols]
    for name, percentile_col in zip(numeric_cols, percentile_cols):
        bucketizer = fit_quantile_bucketizer(train_df, name, percentile_col, 100)
        train_df = bucketizer.transform(train_df)
        stages.append(bucketizer)

    feature_cols = [*categorical_cols, *percentile_cols]
    labelled_df = train_df.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    # Add one example per class as a uniform prior, so training also works on single-class data.
    prior_df = train_df.sparkSession.range(0, 2, 1, 1).select(
        col("id").cast("double").alias("label")
    )
    weighted_df = materialize(
        union_all([labelled_df, prior_df]).groupBy(*labelled_df.columns).count()
    )
    example_count = weighted_df.agg(F.sum("count")).first()[0]

    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=feature_cols, outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count",
        probabilityCol="probabilities",
        regParam=_NUM_HASH_FEATURES / example_count,
        standardization=False,
        tol=1e-5,
    )
    return PipelineModel(
        [*stages, hasher, regression.fit(hasher.transform(weighted_df))]
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted `probability` that the label is true."""
    probability = vector_to_array(col("probabilities"))[1]
    return model.transform(df).select(*df.columns, probability.alias("probability"))


def area_under_roc(scored_df: DataFrame, score_col: str, label_col: str) -> float:
    """Compute the exact ROC AUC: the probability that a positive outscores a negative, with ties counting half."""
    predictions = scored_df.select(
        col(score_col).cast("double").alias("rawPrediction"),
        col(label_col).cast("double").alias("label"),
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)
