"""Event id range pruning. Ids mostly increase over time, so each batch or data file covers only a few ranges."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ordermart.operators.parsing import parse_events

RANGE_BITS = 22
# Range numbers wrap modulo this value, which bounds the number of ranges however scattered the ids are.
RANGES = 1024
MAX_SPANS_IN_A_FILTER = 32

Span = tuple[int, int]


def id_range() -> Column:
    return expr(
        f"CAST(shiftright(CAST(event_id AS BIGINT), {RANGE_BITS}) & {RANGES - 1} AS INT)"
    )


def in_spans(spans: Iterable[Span]) -> Column:
    """Build a pushdown predicate that matches every ``event_id`` in ``spans``, excluding only the widest gaps."""
    merged: list[list[int]] = []
    for min_id, max_id in sorted(spans):
        if merged and min_id <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], max_id)
        else:
            merged.append([min_id, max_id])
    if not merged:
        return lit(False)
    split_indices = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    groups = pairwise(
        [0, *sorted(split_indices[: MAX_SPANS_IN_A_FILTER - 1]), len(merged)]
    )
    return expr(
        " OR ".join(
            f"event_id >= {merged[i][0]} AND event_id <= {merged[j - 1][1]}"
            for i, j in groups
        )
    )


@dataclass(frozen=True)
class BatchProfile:
    """Batch statistics: non-null id count, min and max id per range, and id count per valid business date."""

    ids: int
    spans: dict[int, Span]
    day_sizes: dict[date, int]


def profile_batch(events: DataFrame) -> BatchProfile:
    """Profile a batch in a single scan of two columns, collecting one row per id range and one per date."""
    keys = parse_events(
        events.selectExpr("CAST(event_id AS BIGINT)", "business_date")
    ).withColumn("number", id_range())
    grouped = keys.groupingSets(
        [["number"], ["business_date"]], "number", "business_date"
    )
    stats = grouped.agg(
        count("event_id"), F.min("event_id"), F.max("event_id")
    ).collect()
    return BatchProfile(
        ids=sum(
            id_count
            for range_index, _, id_count, *_ in stats
            if range_index is not None
        ),
        spans={
            range_index: (min_id, max_id)
            for range_index, _, _, min_id, max_id in stats
            if range_index is not None
        },
        day_sizes={day: id_count for _, day, id_count, *_ in stats if day is not None},
    )
