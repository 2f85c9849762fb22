"""Skew-tolerant ordered window functions that stay exact when a key is too large for one task.

Each hot key is range-partitioned into consecutive *slices*, using boundaries sampled from its rows. Window functions
run within each slice. Per-slice aggregates, such as the row count or last value, then carry results across slices.
Without hot keys, this reduces to a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from ordermart.operators.parsing import with_columns_evaluated_once
from ordermart.operators.skew import (
    PIECES_PER_TASK,
    KeyDistribution,
    measure_key_distribution,
)
from ordermart.workspace import checkpoint

SAMPLES_PER_SLICE = 16

_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function defined by four SQL templates so that its results can be merged across slices.

    ``local`` computes the value within a slice, and ``summary`` aggregates a slice. ``carry`` is a window function
    over a key's slice summaries, and ``merged`` combines it with the local value. ``{forward}`` and ``{backward}``
    are placeholders for the ascending and descending window specs, and ``{order}`` for the row's sort key.
    """

    local: str
    summary: str
    carry: str
    merged: str = "coalesce({local}, {carry})"


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return WindowMeasure(
        local="CAST(row_number() OVER ({forward}) AS BIGINT)",
        summary="count(*)",
        carry=f"sum({{summary}}) OVER ({{forward}} {_PRECEDING_FRAME})",
        merged="{local} + coalesce({carry}, 0)",
    )


def _full_frame_measure(agg_expr: str, merge_func: str) -> WindowMeasure:
    return WindowMeasure(
        local=f"{agg_expr} OVER ({{forward}} {_FULL_FRAME})",
        summary=agg_expr,
        carry=f"{merge_func}({{summary}}) OVER ({{forward}} {_FULL_FRAME})",
        merged="coalesce({carry}, {local})",
    )


def size() -> WindowMeasure:
    """Return a measure for the row count per key."""
    return _full_frame_measure("count(*)", "sum")


def maximum(expr: str) -> WindowMeasure:
    """Return a measure for the maximum of ``expr`` per key."""
    return _full_frame_measure(f"max({expr})", "max")


def _offset_measure(
    columns: Sequence[str], offset_func: str, summary_func: str
) -> WindowMeasure:
    struct_expr = f"struct({', '.join(columns)})"
    return WindowMeasure(
        local=f"{offset_func}({struct_expr}) OVER ({{forward}})",
        summary=f"{summary_func}({struct_expr}, {{order}})",
        carry=f"{offset_func}({{summary}}) OVER ({{forward}})",
    )


def lag_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct; null for a key's first row."""
    return _offset_measure(columns, "lag", "max_by")


def lead_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct; null for a key's last row."""
    return _offset_measure(columns, "lead", "min_by")


def _nearest(expr: str, window_spec: str, summary_func: str) -> WindowMeasure:
    return WindowMeasure(
        local=f"last({expr}, true) OVER ({window_spec} {_CUMULATIVE_FRAME})",
        summary=f"{summary_func}({expr}, IF(({expr}) IS NULL, NULL, {{order}}))",
        carry=f"last({{summary}}, true) OVER ({window_spec} {_PRECEDING_FRAME})",
    )


def forward_fill(expr: str) -> WindowMeasure:
    """Return a measure for the last non-null value of ``expr`` at or before the current row."""
    return _nearest(expr, "{forward}", "max_by")


def backward_fill(expr: str) -> WindowMeasure:
    """Return a measure for the first non-null value of ``expr`` at or after the current row."""
    return _nearest(expr, "{backward}", "min_by")


def _window_specs(keys: Sequence[str], order: Sequence[str]) -> dict[str, str]:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return {
        "forward": f"{partition_clause}ORDER BY {', '.join(order)}",
        "backward": f"{partition_clause}ORDER BY {', '.join(f'{name} DESC' for name in order)}",
    }


def _with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    distribution: KeyDistribution,
) -> DataFrame:
    """Add ``_hot_key``, an id for each split key, and ``_slice``, the number of its boundaries at or before the row."""
    sort_key = f"struct({', '.join(order)})"
    keyed_df = df.withColumn("_key", struct(*keys) if keys else lit(0))
    stride = max(distribution.piece_rows // SAMPLES_PER_SLICE, 1)
    max_boundaries = 2 * distribution.tasks * PIECES_PER_TASK
    # Results do not depend on the boundaries, so the sample can be capped. The cap bounds every broadcast here.
    sample = (
        keyed_df.where(distribution.is_hot)
        .where(f"pmod(xxhash64({order[-1]}), {stride}) = 0")
        .selectExpr("_key", f"{sort_key} AS place")
        .limit(max_boundaries * SAMPLES_PER_SLICE)
    )
    every_nth = f"(place, index) -> (index + 1) % {SAMPLES_PER_SLICE} = 0"
    boundaries = checkpoint(
        sample.groupBy("_key")
        .agg(F.expr(f"filter(sort_array(collect_list(place)), {every_nth}) AS _fences"))
        .where("size(_fences) > 0")
        .withColumn("_hot_key", monotonically_increasing_id())
    )
    if keys:
        with_boundaries = keyed_df.join(broadcast(boundaries), "_key", "left")
    else:
        with_boundaries = df.withColumns(
            {"_fences": boundaries.select("_fences").scalar(), "_hot_key": lit(0)}
        )
    indexed_df = with_boundaries.withColumn("_passed", lit(0))
    # Binary search over the boundaries, unrolled into projections to stay within whole-stage codegen.
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        indexed_df = indexed_df.withColumn(
            "_passed",
            F.expr(
                f"IF(get(_fences, _passed + {step - 1}) <= {sort_key}, _passed + {step}, _passed)"
            ),
        )
    # Spark traces join keys back through projections and would inline the search, tripling its size at each step.
    return with_columns_evaluated_once(
        indexed_df.drop("_key", "_fences"), _slice=col("_passed")
    ).drop("_passed")


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``, whose last column must be a unique tiebreaker.

    Chained operations share a single shuffle::

        Sequences.of(events, ORDER_DAY_KEY, ARRIVAL_ORDER)
            .annotate(before=lag_row("status"))
            .where("NOT before.status <=> status")
            .annotate(stay_no=position())
            .rows
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    load: KeyDistribution

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distribution: KeyDistribution | None = None,
    ) -> Self:
        """Split the hot keys of ``df`` into slices. ``df`` is read more than once, so checkpoint it if expensive."""
        distribution = distribution or measure_key_distribution(df, keys)
        return cls(
            _with_slices(df, keys, order, distribution) if distribution.hot else df,
            keys,
            order,
            distribution,
        )

    @property
    def sliced(self) -> bool:
        return bool(self.load.hot)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_hot_key", "_slice") if self.sliced else self.frame

    def where(self, condition: Column | str) -> Self:
        """Filter the sequences to the rows matching ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def annotate(self, **measures: WindowMeasure) -> Self:
        """Add one new column per measure."""
        local_specs = _window_specs(
            [*self.keys, "_hot_key", "_slice"] if self.sliced else self.keys, self.order
        )
        df = self.frame.selectExpr(
            "*",
            *(
                f"{measure.local.format(**local_specs)} AS {name}"
                for name, measure in measures.items()
            ),
        )
        if self.sliced:
            merged_columns = {
                name: F.expr(measure.merged.format(local=name, carry=f"_carry.{name}"))
                for name, measure in measures.items()
            }
            carry_df = broadcast(self._carries(measures))
            df = (
                df.join(carry_df, ["_hot_key", "_slice"], "left")
                .withColumns(merged_columns)
                .drop("_carry")
            )
        return replace(self, frame=df)

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Return one row per hot key slice, with each measure's carry value from the key's other slices."""
        sort_key = f"struct({', '.join(self.order)})"
        carry_specs = _window_specs(["_hot_key"], ["_slice"])
        summaries = (
            # The first predicate is pushed down to the scan, so rows for other keys are never parsed.
            self.frame.where(self.load.is_hot & isnotnull("_hot_key"))
            .groupBy("_hot_key", "_slice")
            .agg(
                *(
                    F.expr(measure.summary.format(order=sort_key)).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        carry_exprs = ", ".join(
            f"{measure.carry.format(summary=name, **carry_specs)} AS {name}"
            for name, measure in measures.items()
        )
        return checkpoint(
            summaries.selectExpr(
                "_hot_key", "_slice", f"struct({carry_exprs}) AS _carry"
            )
        )
