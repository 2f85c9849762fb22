"""Select deliveries to append to the event log: complete, deduplicated by event id, and not already stored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    shiftright,
)

from ordermart.functions.events import has_bits, event_id_bloom_mask
from ordermart.operators.id_ranges import BatchProfile, in_spans, profile_batch
from ordermart.operators.latest import first_per_key
from ordermart.operators.parsing import cast_to_log_schema
from ordermart.schema import EVENT_COLUMNS
from ordermart.workspace import checkpoint

DELIVERY_ORDER = "delivery_seq"
# Maximum number of 8-byte ids to broadcast to the executors.
MAX_BROADCAST_IDS = 1_000_000
_BLOCK_BITS = range(3, 48, 3)


def filter_complete_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with no nulls in the eight event columns. Empty or malformed strings are kept."""
    return deliveries.where(
        " AND ".join(f"{name} IS NOT NULL" for name in EVENT_COLUMNS)
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the first complete delivery for each event id, preserving its raw values.

    Deliveries are ordered by ``delivery_seq``. If that column is missing, they are ordered by the raw ``ingested_at``
    and then by the remaining columns, so the result never depends on input row order.
    """
    order_by = (
        [DELIVERY_ORDER]
        if DELIVERY_ORDER in deliveries.columns
        else ["ingested_at", *EVENT_COLUMNS[1:]]
    )
    return cast_to_log_schema(
        first_per_key(filter_complete_deliveries(deliveries), ["event_id"], order_by)
    )


def _prefilter_log_by_ids(
    event_log: DataFrame, ids: DataFrame, max_blocks: int
) -> DataFrame:
    """Prefilter ``event_log`` to possible matches, without shuffling it, when ``ids`` is too large to broadcast.

    Adjacent ids are grouped into the smallest blocks ``max_blocks`` allows, each with a single-word Bloom filter.
    Ids mostly increase over time, so old blocks receive few or no deliveries and nearly all history is pruned.
    """
    estimates = ids.select(
        *(approx_count_distinct(shiftright("event_id", bits)) for bits in _BLOCK_BITS)
    ).first()
    valid_shifts = (
        bits
        for bits, count in zip(_BLOCK_BITS, estimates, strict=True)
        if count <= 0.8 * max_blocks
    )
    block = shiftright("event_id", next(valid_shifts, _BLOCK_BITS[-1]))
    mask = event_id_bloom_mask(range(3))
    bloom_filters = checkpoint(
        ids.groupBy(block.alias("block")).agg(bit_or(mask).alias("word"))
    )
    if bloom_filters.count() > max_blocks:
        return event_log
    return event_log.join(
        broadcast(bloom_filters),
        (block == col("block")) & has_bits("word", mask),
        "left_semi",
    )


def already_logged(
    event_log: DataFrame,
    deliveries: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
    profile: BatchProfile | None = None,
) -> DataFrame:
    """Return the rows of ``event_log`` whose event id also appears in ``deliveries``.

    An id can be redelivered under any business date, so all dates are searched, but only within the batch's id
    ranges. The batch is profiled first unless ``profile`` is given. A small batch is broadcast to avoid shuffling
    the log. For a large batch, the log is prefiltered with Bloom filters before the join.
    """
    profile = profile or profile_batch(deliveries)
    ids = deliveries.selectExpr("CAST(event_id AS BIGINT) AS event_id").dropna()
    candidates = event_log.where(in_spans(profile.spans.values()))
    if profile.ids <= max_broadcast_ids:
        return candidates.join(broadcast(ids), "event_id", "left_semi")
    return _prefilter_log_by_ids(candidates, ids, max_broadcast_ids).join(
        ids.distinct(), "event_id", "left_semi"
    )


def find_new_events(
    deliveries: DataFrame, event_log: DataFrame, profile: BatchProfile | None = None
) -> DataFrame:
    """Return the deduplicated ``deliveries`` not yet in ``event_log``. Only the log's ``event_id`` column is read."""
    existing_ids = already_logged(
        event_log.select("event_id"), deliveries, profile=profile
    )
    return deduplicate_deliveries(deliveries).join(
        existing_ids, "event_id", "left_anti"
    )
