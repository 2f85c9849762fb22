"""HyperLogLog sketches and Bloom filters that can be stored and queried without rescanning the log."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    collect_set,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    inline_outer,
    lit,
    struct,
)

from ordermart.functions.events import has_bits, event_id_bloom_mask
from ordermart.operators.id_ranges import id_range
from ordermart.operators.ingest import DELIVERY_ORDER
from ordermart.operators.latest import get_latest_events
from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.skew import measure_key_distribution, salted_join
from ordermart.reports.customers import explode_periods
from ordermart.schema import SUMMARY_KEY
from ordermart.workspace import create_scratch_table

# 2^14 HyperLogLog registers: at most 16 kB per mart row, for a standard error of 0.8%.
SKETCH_PRECISION = 14

# Split-block Bloom filter with four 64-bit words per block. An id sets two bits in each word of one block.
# Including the block index, this costs 2.5 bytes per id for a false positive rate of about 0.15%.
IDS_PER_BLOCK = 16
_WORD_HASH_INDEXES = {f"word_{i}": (2 * i, 2 * i + 1) for i in range(4)}
_SEGMENT_COLUMNS = ["id_range", "lowest", "highest", "blocks"]


def build_customer_sketches(log: DataFrame) -> DataFrame:
    """Return the current order count and a mergeable HyperLogLog customer sketch per business day and status."""
    return (
        get_latest_events(parse_valid_events(log))
        .groupBy(*SUMMARY_KEY)
        .agg(
            expr("count(*) AS order_days"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, week and month using only the output of ``build_customer_sketches``."""
    return (
        explode_periods(sketches)
        .groupBy("period", "period_start")
        .agg(
            expr("sum(order_days) AS order_days"),
            expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers_estimate"),
        )
    )


def _block_index() -> Column:
    return expr("pmod(xxhash64(event_id), blocks)")


def build_event_id_bloom_filter(events: DataFrame) -> DataFrame:
    """Build one Bloom filter per event id range, as a table with one row per block.

    Each file covers few id ranges, so partial aggregation fills the blocks before the shuffle. To update a stored
    table, append the filter built from a new load's events; existing rows never need to be rebuilt.
    """
    ids = events.select("event_id", id_range().alias("id_range"))
    segments = ids.groupBy("id_range").agg(
        F.min("event_id"), F.max("event_id"), ceil(count("*") / IDS_PER_BLOCK)
    )
    word_aggs = (
        bit_or(event_id_bloom_mask(hash_indexes)).alias(word)
        for word, hash_indexes in _WORD_HASH_INDEXES.items()
    )
    # The number of id ranges is fixed, which bounds the broadcast size.
    ids_with_block = ids.join(
        broadcast(segments.toDF(*_SEGMENT_COLUMNS)), "id_range"
    ).withColumn("block", _block_index())
    return ids_with_block.groupBy(*_SEGMENT_COLUMNS, "block").agg(*word_aggs)


def screen_event_ids(deliveries: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe ``bloom_filter`` for each delivered event id.

    ``maybe_logged`` is false only if the id is definitely not in the log the filter was built from. Most new ids fall
    outside the min/max bounds of every filter and read no block.
    """
    ids = (
        deliveries.where("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(count_distinct(DELIVERY_ORDER).alias("deliveries"))
    )
    # A whole batch may fall in one id range, so salt the join to each range's list of filters to avoid skew.
    segment_index = bloom_filter.groupBy("id_range").agg(
        collect_set(struct(*_SEGMENT_COLUMNS[1:])).alias("segments")
    )
    key_distribution = measure_key_distribution(
        deliveries.select(id_range().alias("id_range")), ["id_range"]
    )
    ids_with_range = ids.withColumn("id_range", id_range())
    ids_with_segments = salted_join(
        ids_with_range,
        create_scratch_table(segment_index),
        ["id_range"],
        ["event_id"],
        key_distribution,
    )
    matching_segments = inline_outer(
        expr(
            "filter(segments, each -> each.lowest <= event_id AND event_id <= each.highest)"
        )
    )
    # Ids with no matching filter use event_id as their block, so that null join keys do not all land in one task.
    probes = ids_with_segments.select(
        *ids.columns, "id_range", matching_segments
    ).withColumn("block", coalesce(_block_index(), "event_id"))
    all_bits_set = reduce(
        and_,
        (
            has_bits(word, event_id_bloom_mask(hash_indexes))
            for word, hash_indexes in _WORD_HASH_INDEXES.items()
        ),
    )
    probe_results = probes.join(bloom_filter, [*_SEGMENT_COLUMNS, "block"], "left")
    return probe_results.groupBy(*ids.columns).agg(
        bool_or(coalesce(all_bits_set, lit(False))).alias("maybe_logged")
    )
