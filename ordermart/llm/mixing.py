"""Mix sources to target weights using Pareto order sampling.

If a source's target is 2.3 times its size, every document gets two guaranteed copies. The remaining 0.3 is a fixed-size
sample with unequal probabilities (Rosén, "On sampling with probability proportional to size", 1997): each
document draws a uniform number and is ranked by the odds of that number divided by its inclusion odds, and the lowest
ranks are selected. Unlike Bernoulli sampling, this meets the target even for small sources.

To avoid sorting an entire source, ranks are aggregated into bins and only the bin containing the cutoff is sorted.
This yields one cutoff per source, to which each document's rank is compared. Only the DataFrame API is used.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ordermart.llm.columns import let, temp_column_name, with_struct_fields, word_count
from ordermart.llm.tables import with_lookup_column
from ordermart.workspace import create_scratch_table

# Word count at which the default preference is 0.5, so that full articles are favoured over fragments.
TYPICAL_WORDS = 200
DRAW_BITS = 52
ROWS_PER_PARTITION_BITS = 33


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sorted_df = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed_df = create_scratch_table(
        sorted_df.withColumn("serial", monotonically_increasing_id())
    )
    partitioned_df = indexed_df.withColumn(
        "part", shiftright("serial", ROWS_PER_PARTITION_BITS)
    )
    # One row per sort partition, which keeps both the window and the broadcast small.
    stats_df = partitioned_df.groupBy("part").agg(
        count("*").alias("sources"), F.min("serial").alias("first")
    )
    offsets_df = stats_df.selectExpr(
        "part", "sum(sources) OVER (ORDER BY part) - sources - first AS shift"
    )
    weight = array(*(lit(float(weight)) for weight in cycle))[
        (col("serial") + col("shift")) % len(cycle)
    ]
    return partitioned_df.join(broadcast(offsets_df), "part").select(
        "source", weight.alias("weight")
    )


def _sampling_inputs(preference: Column | None, seed: int) -> Column:
    """Return a struct of a document's sampling inputs: source, size, preference and uniform draw."""
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("long"), "text"), 64 - DRAW_BITS
    )

    def build_inputs(size: Column) -> Column:
        score = (
            size / (size + TYPICAL_WORDS)
            if preference is None
            else nanvl(preference.cast("double"), lit(0.0))
        )
        return struct(
            col("source"),
            size.alias("size"),
            least(greatest(score, lit(0.0)), lit(1.0))
            .cast("decimal(7,6)")
            .alias("preference"),
            ((hash_bits + 0.5) / 2.0**DRAW_BITS).alias("draw"),
        )

    return let(word_count("text"), build_inputs)


def _allocate_target_words(sources_df: DataFrame, max_copies: int) -> Column:
    """Allocate the total word count by weight, iteratively redistributing any excess over a source's cap."""
    weight = col("weight")
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining = F.sum(col("source_size") - when(is_capped, cap).otherwise(0))
        words, weight_sum = sources_df.agg(
            remaining, F.sum(when(~is_capped, weight.cast("decimal(38,18)")))
        ).first()
        if not weight_sum or words / float(weight_sum) <= words_per_weight:
            return least(weight * words_per_weight, cap.cast("double"))
        words_per_weight = words / float(weight_sum)


def _build_source_plans(
    inputs_df: DataFrame, weights: DataFrame, max_copies: int
) -> DataFrame:
    """Return a ``plan`` per ``source``: its target, guaranteed copies and the fraction of words left to sample."""
    stats_df = inputs_df.groupBy("source").agg(
        count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        expr(
            "CAST(try_divide(sum(size * preference), sum(size)) AS DOUBLE) AS mean_preference"
        ),
    )
    weights_df = weights.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted_df = stats_df.join(weights_df, expr("source <=> weighted"), "left")
    sources_df = create_scratch_table(
        weighted_df.withColumn("weight", expr("greatest(nanvl(weight, 0D), 0D)"))
    )
    rate = expr("coalesce(try_divide(target, source_size), 0D)")
    copy_cols = [
        floor(rate).alias("certain_copies"),
        (rate - floor(rate)).alias("fraction"),
    ]
    plan = struct("documents", "source_size", "mean_preference", "target", *copy_cols)
    return sources_df.withColumn(
        "target", _allocate_target_words(sources_df, max_copies)
    ).select("source", plan.alias("plan"))


def _inclusion_probability(inputs: Column, plan: Column) -> Column:
    """Adjust the source's sampling fraction by preference, staying in [0, 1] and preserving the expected word count."""
    fraction = plan["fraction"]
    preference_delta = inputs["preference"].cast("double") - plan["mean_preference"]
    return when(
        inputs["size"] > 0, fraction + fraction * (1 - fraction) * preference_delta
    ).otherwise(0.0)


def _odds(probability: Column) -> Column:
    return probability / greatest(1 - probability, lit(2.0**-DRAW_BITS))


def _sampling_rank(inputs: Column, plan: Column) -> Column:
    """Return the draw's odds divided by the inclusion odds, or null if the document cannot be sampled."""
    return try_divide(
        _odds(inputs["draw"]), _odds(_inclusion_probability(inputs, plan))
    )


def _compute_rank_cutoffs(
    inputs_df: DataFrame, plans_df: DataFrame, unit: str
) -> DataFrame:
    """Return the inclusive rank ``cutoff`` per ``source`` that brings its sample closest to the target size.

    A source with n documents is split into about sqrt(n) bins of about sqrt(n) documents each.
    """
    inputs = struct(*inputs_df.columns)
    plan = col("plan")
    # Scaling by the source's base odds makes the ranks nearly uniform again, which avoids skewed bins.
    scaled_rank = col("rank") * _odds(plan["fraction"])
    ranked_df = (
        with_lookup_column(inputs_df, col("source"), plans_df, "plan", col("draw"))
        .withColumns(
            {
                "rank": _sampling_rank(inputs, plan),
                "units": col("size") if unit == "words" else lit(1),
            }
        )
        .where("rank IS NOT NULL")
        .withColumn("bin", floor((1 - 1 / (1 + scaled_rank)) * sqrt(plan["documents"])))
    )
    expected_units = (col("units") * _inclusion_probability(inputs, plan)).cast(
        "decimal(28,9)"
    )
    bins_df = ranked_df.groupBy("source", "bin").agg(
        F.sum("units").alias("units"),
        F.sum(expected_units).alias("expected"),
        F.max("rank").alias("last_rank"),
    )
    window = Window.partitionBy("source")
    cumulative_df = bins_df.withColumns(
        {
            "room": F.sum("expected").over(window)
            - F.sum("units").over(window.orderBy("bin"))
            + col("units"),
            "rank_before": lag("last_rank").over(window.orderBy("bin")),
            "last_bin": F.max("bin").over(window),
        }
    )
    join_key = struct("source", "bin")
    cutoff_bins_df = cumulative_df.where(
        "room >= 0 AND (room < units OR bin = last_bin)"
    )
    cutoff_bins_df = create_scratch_table(
        cutoff_bins_df.select(
            join_key.alias("place"), struct("room", "rank_before").alias("edge")
        )
    )
    boundary_df = with_lookup_column(
        ranked_df.drop("plan"), join_key, cutoff_bins_df, "edge", col("draw")
    ).where("edge IS NOT NULL")
    rank_units_df = boundary_df.groupBy("source", "edge", "rank").agg(
        F.sum("units").alias("units")
    )
    within_budget = F.sum("units").over(window.orderBy("rank")) - col(
        "units"
    ) / 2 <= col("edge.room")
    candidates_df = rank_units_df.select(
        "source",
        when(within_budget, col("rank"))
        .otherwise(col("edge.rank_before"))
        .alias("rank"),
    )
    return candidates_df.groupBy("source").agg(F.max("rank").alias("cutoff"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_copies: int = 3,
    preference: Column | None = None,
    unit: Literal["words", "documents"] = "words",
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix with the same total word count as ``docs``, adding these columns:

    - ``size`` and ``source_size``: the word counts of the document and of its ``source``;
    - ``target``: the source's share of all words according to ``weights`` (``source``, ``weight``), capped at
      ``max_copies`` times its size;
    - ``inclusion``: the probability of one copy beyond the guaranteed ones. It increases with ``preference``, a value
      from 0 to 1 such as a quality score (null is treated as 0), which by default increases with document size;
    - ``copies`` and ``taken``: the number of copies and their total word count.

    ``unit`` sets how a source's fixed sample size is measured. With "words", the source misses its target by at most
    half a document. With "documents", the sample size is the rounded sum of the inclusion probabilities, and the word
    count varies more.

    A null source is treated as its own group. Sources without a positive weight get no copies. Null or empty texts
    have size 0 and get no copies. The draw is a hash of seed, id and text, so reruns are deterministic and duplicate
    rows are sampled together.
    """
    inputs_df = create_scratch_table(
        docs.select(inline(array(_sampling_inputs(preference, seed))))
    )
    plans_df = _build_source_plans(inputs_df, weights, max_copies)
    cutoffs_df = _compute_rank_cutoffs(inputs_df, plans_df, unit).withColumnRenamed(
        "source", "sampled"
    )
    lookup_df = plans_df.join(cutoffs_df, expr("source <=> sampled"), "left")
    lookup_df = create_scratch_table(
        lookup_df.select(
            "source", col("plan").withField("cutoff", col("cutoff")).alias("plan")
        )
    )
    temp_name = temp_column_name()
    plan = col(temp_name)

    def build_mix_fields(inputs: Column) -> Column:
        is_sampled = coalesce(
            _sampling_rank(inputs, plan) <= plan["cutoff"], lit(False)
        )
        copies = when(
            inputs["size"] > 0, plan["certain_copies"] + is_sampled.cast("long")
        ).otherwise(0)
        return struct(
            inputs["size"].alias("size"),
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            _inclusion_probability(inputs, plan).alias("inclusion"),
            copies.cast("int").alias("copies"),
            (copies * inputs["size"]).alias("taken"),
        )

    planned_df = with_lookup_column(
        docs, col("source"), lookup_df, temp_name, xxhash64("doc_id", "text")
    )
    return with_struct_fields(
        planned_df, let(_sampling_inputs(preference, seed), build_mix_fields)
    ).drop(temp_name)


def replicate_documents(planned_df: DataFrame) -> DataFrame:
    """Build the mix by repeating each row of the ``plan_mix`` output ``copies`` times."""
    temp_name = temp_column_name()
    return planned_df.select(
        "*", explode(array_repeat(lit(0), col("copies"))).alias(temp_name)
    ).drop(temp_name)
