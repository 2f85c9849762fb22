"""Anomaly scoring and ranking for source files.

A file's features are its size, lateness, status mix and amounts. They are compared with a baseline from its *peer
group*, the files whose names differ only in their numbers. Baselines use each feature's median and a robust spread, so
outliers do not distort them. Smaller peer groups are shrunk more strongly towards the global baseline. The variance
also includes sampling noise; otherwise files with very few events would dominate the ranking.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, regexp_replace

from ordermart.functions.money import to_decimal
from ordermart.functions.temporal import lag_days
from ordermart.operators.parsing import parse_events
from ordermart.operators.sequences import Sequences, position
from ordermart.operators.skew import salted_join
from ordermart.workspace import checkpoint, create_scratch_table

# Per-event expressions that are averaged into file features. The log scale keeps a single outlier from dominating.
MEAN_FEATURES = {
    "mean_log_lag": "sign(lag_days) * log1p(abs(lag_days))",
    "mean_log_amount": "log1p(abs(value))",
}
SHARE_FEATURES = {
    "unreadable_share": "double(lag_days IS NULL)",
    "paid_share": "double(status = 'paid')",
    "pending_share": "double(status = 'pending')",
    "other_status_share": "double(status NOT IN ('paid', 'pending'))",
    "nonpositive_share": "double(value <= 0)",
}
# Each feature's transform, and an aggregate for its transformed sampling variance in a single-event file. The
# arcsine transform stabilises the variance of proportions, so one rare event does not count as a large deviation.
_SCALES = {
    "events": ("ln(events)", "1D"),
    **{
        name: (name, f"avg({name}_squared) - pow(avg({name}), 2)")
        for name in MEAN_FEATURES
    },
    **{name: (f"asin(sqrt({name}))", "0.25D") for name in SHARE_FEATURES},
}

# Weight of the global baseline, as an equivalent number of peers.
PRIOR_PEERS = 5

# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_DECILE_RANGE = 2 * NormalDist().inv_cdf(0.9)
_MIN_VARIANCE = 1e-12


def compute_file_features(log: DataFrame) -> DataFrame:
    """Return one row of features per source file, including the mean of squares for each mean feature."""
    events = parse_events(log).withColumns(
        {"lag_days": lag_days(), "value": to_decimal().cast("double")}
    )
    return events.groupBy("source_file").agg(
        F.expr("count(*) AS events"),
        *(
            F.expr(f"avg({expr}) AS {name}")
            for name, expr in (MEAN_FEATURES | SHARE_FEATURES).items()
        ),
        *(
            F.expr(f"avg(pow({expr}, 2)) AS {name}_squared")
            for name, expr in MEAN_FEATURES.items()
        ),
    )


def _norm(name: str) -> str:
    """Build the SQL aggregate for a feature's baseline: its 10th, 50th and 90th percentiles and sampling variance."""
    scaled_expr, sampling_var = _SCALES[name]
    return f"array_append(percentile_approx({scaled_expr}, array(0.1, 0.5, 0.9)), {sampling_var})"


def fit_peer_baselines(files: DataFrame) -> DataFrame:
    """Return one row per ``peers`` group, with its baselines shrunk towards the global ones according to its size."""
    global_baselines = files.selectExpr(*map(_norm, _SCALES)).first()
    peer_df = files.groupBy("peers").agg(
        F.expr("count(*) AS files"), *(F.expr(f"{_norm(n)} AS {n}") for n in _SCALES)
    )
    # A file is not its own peer, so a single-file group falls back to the global baseline.
    weight = F.expr(f"(files - 1) / (files - 1 + {PRIOR_PEERS})")

    def shrink_baseline(name: str, prior: list[float] | None) -> Column:
        prior = prior or [0.0] * 4
        shrunk_stats = (
            weight * col(name)[i] + (1 - weight) * value
            for i, value in enumerate(prior)
        )
        # Add variance the further the median is shrunk, or every file in a small, distinct feed would look anomalous.
        shrinkage_var = weight * (1 - weight) * F.pow(col(name)[1] - prior[1], 2)
        return array(*shrunk_stats, shrinkage_var).alias(f"{name}_norm")

    return peer_df.select("peers", *map(shrink_baseline, _SCALES, global_baselines))


def _squared_deviation(name: str) -> str:
    scaled_expr, _ = _SCALES[name]
    p10, median, p90, sampling_var, shrinkage_var = (
        f"{name}_norm[{index}]" for index in range(5)
    )
    variance = f"pow(({p90} - {p10}) / {_DECILE_RANGE}, 2) + {shrinkage_var} + greatest({sampling_var}, {_MIN_VARIANCE}) / events"
    return f"coalesce(pow({scaled_expr} - {median}, 2) / ({variance}), 0)"


def rank_file_anomalies(log: DataFrame) -> DataFrame:
    """Return each source file's features, ``anomaly_score``, top contributor (``main_trait``) and 1-based rank.

    The score is the root mean square of the feature z-scores; values up to 1 are typical.
    """
    files = checkpoint(compute_file_features(log)).withColumn(
        "peers", regexp_replace("source_file", r"\d+", "#")
    )
    deviations = ", ".join(
        f"struct({_squared_deviation(name)} AS squared, '{name}' AS trait)"
        for name in _SCALES
    )
    scored = (
        salted_join(
            files,
            create_scratch_table(fit_peer_baselines(files)),
            ["peers"],
            ["source_file"],
        )
        .selectExpr("*", f"array({deviations}) AS deviations")
        .selectExpr(
            "source_file",
            "peers",
            *_SCALES,
            f"sqrt(aggregate(deviations.squared, 0D, (sum, each) -> sum + each) / {len(_SCALES)}) AS anomaly_score",
            "array_max(deviations).trait AS main_trait",
        )
    )
    ranking = Sequences.of(
        scored.selectExpr("*", "-anomaly_score AS negated"),
        [],
        ["negated", "source_file"],
    )
    return ranking.annotate(anomaly_rank=position()).rows.drop("negated")
