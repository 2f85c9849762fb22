"""Customer segmentation by recency, frequency and monetary value (RFM) using k-means."""

from dataclasses import astuple, dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ordermart.functions.money import total_or_zero
from ordermart.operators.filters import filter_to_window
from ordermart.operators.latest import get_latest_events
from ordermart.operators.parsing import parse_valid_events
from ordermart.window import Day, RunWindow
from ordermart.workspace import create_local_dataframe

FEATURES = (
    "double(recency_days)",
    "ln(paid_orders)",
    "log1p(greatest(paid_amount, 0))",
)
_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)
_SAME_POINT_TOLERANCE = 1e-18


def compute_customer_rfm(log: DataFrame, as_of: Day, days: int = 90) -> DataFrame:
    """Compute the recency, count and total amount of each customer's paid orders in ``days`` days ending ``as_of``."""
    window = RunWindow.ending(as_of, days - 1)
    return (
        get_latest_events(parse_valid_events(filter_to_window(log, window)))
        .where("status = 'paid'")
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"datediff(DATE'{window.process_date}', max(business_date)) AS recency_days"
            ),
            F.expr("count(*) AS paid_orders"),
            total_or_zero().alias("paid_amount"),
        )
    )


@dataclass
class SegmentModel:
    """Feature scaling parameters and segment centroids in standardised units. Segments are numbered from 0."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, customers: DataFrame, num_segments: int = 5, seed: int = 0) -> Self:
        """Cluster the ``compute_customer_rfm`` output, which is read many times. Segment ids increase with spend."""
        moments = customers.selectExpr(
            f"array({', '.join(f'coalesce(avg({expr}), 0)' for expr in FEATURES)})",
            f"array({', '.join(f'IF(min({expr}) < max({expr}), stddev_pop({expr}), 0)' for expr in FEATURES)})",
        ).first()
        model = cls(*moments, centres=[[0.0] * len(FEATURES)])
        if any(model.deviations):
            features_df = customers.select(
                array_to_vector(model._point()).alias("features")
            )
            kmeans_model = KMeans(
                k=num_segments, seed=seed, maxIter=100, tol=0.005
            ).fit(features_df)
            clusters = zip(
                kmeans_model.clusterCenters(),
                kmeans_model.summary.clusterSizes,
                strict=False,
            )
            model.centres = [centre.tolist() for centre, size in clusters if size]
            model._fill_empty_segments(customers, num_segments)
        model.centres.sort(key=lambda centre: centre[::-1])
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        create_local_dataframe(spark, [astuple(self)], _MODEL_SCHEMA).write.parquet(
            path
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid."""
        return customers.withColumn("segment", self._nearest()["segment"])

    def _scaled(self) -> list[str]:
        return [
            f"({feature} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for feature, mean, stddev in zip(
                FEATURES, self.means, self.deviations, strict=True
            )
        ]

    def _point(self) -> Column:
        return F.expr(f"array({', '.join(self._scaled())})")

    def _nearest(self) -> Column:
        def squared_distance(centre: list[float]) -> str:
            return " + ".join(
                f"pow({x} - {coord!r}D, 2)"
                for x, coord in zip(self._scaled(), centre, strict=True)
            )

        candidates = (
            f"struct({squared_distance(c)} AS distance, {i} AS segment)"
            for i, c in enumerate(self.centres)
        )
        return F.expr(f"array_min(array({', '.join(candidates)}))")

    def _fill_empty_segments(self, customers: DataFrame, num_segments: int) -> None:
        """Add the farthest points as centroids, since k-means can return too few clusters when many points coincide."""
        while len(self.centres) < num_segments:
            farthest_agg = F.max(struct(self._nearest()["distance"], self._point()))
            distance, farthest_point = customers.select(farthest_agg).first()[0]
            if distance < _SAME_POINT_TOLERANCE:
                return
            self.centres.append(farthest_point)
