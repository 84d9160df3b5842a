"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillflow.storage import materialize

MEASURES = ("recency_days", "order_ct", "order_amount")
_SEED = 7


@dataclass(frozen=True)
class Segmentation:
    """Standardisation parameters for the log-transformed measures, and the cluster centres in that space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return a buyer's standardised features. A measure with zero variance maps to 0."""
        return [
            (_log_transform(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest cluster centre."""
        point = F.col("_point")
        distances = array(
            *(
                sum((point[i] - value) ** 2 for i, value in enumerate(centre))
                for centre in self.centres
            )
        )
        nearest_index = array_position(distances, array_min(distances)) - 1
        features_df = profiles.withColumn("_point", array(*self.point()))
        return features_df.select(
            *profiles.columns, nearest_index.cast("int").alias("segment")
        )


def fit_segments(profiles: DataFrame, num_segments: int = 5) -> Segmentation:
    """Cluster materialized buyer profiles with k-means, numbering the segments by ascending spend."""
    log_measures = [_log_transform(name) for name in MEASURES]
    buyer_count, means, stddevs = profiles.agg(
        count("*"),
        array(*(avg(col) for col in log_measures)),
        array(
            *(
                when(F.min(col) < F.max(col), stddev_pop(col)).otherwise(0.0)
                for col in log_measures
            )
        ),
    ).first()
    origin = [0.0] * len(MEASURES)
    if not buyer_count:
        return Segmentation(origin, stddevs, [origin])

    scaler = Segmentation(means, stddevs, [origin])
    points = materialize(
        profiles.groupBy(array(*scaler.point()).alias("point")).count()
    )
    # With no more distinct points than segments, each point is its own centre.
    centres = [row.point for row in points.take(num_segments + 1)]
    if len(centres) > num_segments:
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            seed=_SEED,
            initSteps=num_segments,
            maxIter=100,
            tol=1e-3,
        )
        model = kmeans.fit(
            points.withColumn("features", array_to_vector(F.col("point")))
        )
        centres = [centre.tolist() for centre in model.clusterCenters()]
    return Segmentation(
        means, stddevs, sorted(centres, key=lambda centre: centre[::-1])
    )


def _log_transform(col_name: str) -> Column:
    return log1p(greatest(F.col(col_name).cast("double"), lit(0.0)))
