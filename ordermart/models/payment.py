"""Payment probability for orders that first arrive as pending.

The model is a logistic regression on features of the first event: amount magnitude, feed and lateness.
"""

from dataclasses import astuple, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    split,
)

from ordermart.functions.events import feed
from ordermart.functions.money import to_decimal
from ordermart.functions.temporal import lag_days
from ordermart.operators.latest import first_state, latest_state
from ordermart.operators.parsing import parse_valid_events
from ordermart.schema import ORDER_DAY_KEY
from ordermart.window import DEFAULT_LOOKBACK_DAYS
from ordermart.workspace import checkpoint, create_local_dataframe

# Number of hash buckets for feeds. Every feed, however rare, maps to one bucket's coefficient.
FEED_BUCKETS = 4096
# Precision of the Gaussian prior on each coefficient, which keeps those supported by few orders close to zero.
PRIOR_PRECISION = 4.0
_MAX_LOG_ODDS = 20
_MODEL_SCHEMA = "coefficients array<double>, intercept double"


def pending_orders(log: DataFrame) -> DataFrame:
    """Return the first event of each order-day that starts as pending, labelled by whether its last event is paid."""
    return (
        parse_valid_events(log)
        .groupBy(*ORDER_DAY_KEY)
        .agg(
            first_state("status", "amount", "source_file").alias("first"),
            latest_state("status").alias("last"),
        )
        .where("first.status = 'pending'")
        .selectExpr(*ORDER_DAY_KEY, "first.*", "last.status = 'paid' AS ended_paid")
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "log_amount": coalesce(log1p(F.abs(to_decimal())), lit(0.0)),
        "untimely": (~lag_days().between(0, DEFAULT_LOOKBACK_DAYS)).cast("double"),
        "feed_bucket": pmod(F.hash(feed()), lit(FEED_BUCKETS)),
    }


def _assemble_feature_vectors(examples: DataFrame) -> DataFrame:
    """Return ``label`` and sparse ``features``. The bucket count is set in metadata to avoid a scan to infer it."""
    input_df = examples.withMetadata(
        "feed_bucket", {"ml_attr": {"type": "nominal", "num_vals": FEED_BUCKETS}}
    )
    encoded = (
        OneHotEncoder(inputCol="feed_bucket", outputCol="feed", dropLast=False)
        .fit(input_df)
        .transform(input_df)
    )
    assembler = VectorAssembler(
        inputCols=["log_amount", "untimely", "feed"], outputCol="features"
    )
    return (
        assembler.transform(encoded)
        .select("label", "features")
        .withMetadata("features", {})
    )


@dataclass(frozen=True)
class PaymentModel:
    """Logistic regression with coefficients in the order: log amount, arrival outside the lookback, feed buckets."""

    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(cls, orders: DataFrame) -> Self:
        """Fit on all the given ``pending_orders`` rows, whose outcomes should be final. The input is read twice."""
        features = _feature_columns()
        examples = orders.withColumns(features).selectExpr(
            *features, "double(ended_paid) AS label"
        )
        # One pseudo-observation per class keeps the fit finite when the input is empty or has only one class.
        prior = create_local_dataframe(
            orders.sparkSession,
            [(0.0, 0.0, 0, label) for label in (0, 1)],
            examples.schema,
        )
        reg_param = PRIOR_PRECISION / (orders.count() + 2)
        regression = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-5
        )
        model = regression.fit(
            _assemble_feature_vectors(
                checkpoint(examples.union(prior).hint("rebalance"))
            )
        )
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        create_local_dataframe(spark, [astuple(self)], _MODEL_SCHEMA).write.parquet(
            path
        )

    def score(self, first_events: DataFrame) -> DataFrame:
        """Add ``paid_probability``, strictly between 0 and 1, to each order's parsed first event."""
        log_amount, untimely, feed_bucket = _feature_columns().values()
        amount_coef, lateness_coef, *feed_coefs = self.coefficients
        feed_coef = split(lit(",".join(map(str, feed_coefs))), ",").cast(
            "array<double>"
        )[feed_bucket]
        log_odds = (
            self.intercept
            + amount_coef * log_amount
            + lateness_coef * untimely
            + feed_coef
        )
        log_odds = least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))
        return first_events.withColumn("paid_probability", 1 / (1 + exp(-log_odds)))
