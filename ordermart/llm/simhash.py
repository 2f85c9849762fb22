"""Near-duplicate detection by SimHash (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Distinct fingerprints are grouped into tiles and compared by exact Hamming distance (XOR and popcount). The distance
between two fingerprints is at least the difference of their popcounts. Each tile therefore holds fingerprints with
the same popcount, and tile pairs whose popcounts differ by more than the radius are never generated. Each task further
partitions its two tiles by the popcounts of a fingerprint's four 16-bit blocks, and prunes subtile pairs the same way.

Fingerprints are deduplicated before any comparison, and each task returns only a spanning forest of its edges. Large
groups of exact or near duplicates therefore cause neither task skew nor a quadratic number of output pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ordermart.llm.batches import make_batched_udf
from ordermart.llm.columns import document_key, temp_column_name
from ordermart.llm.tables import with_lookup_column
from ordermart.operators.components import connected_components
from ordermart.workspace import create_scratch_table

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16
COMPARISONS_PER_BATCH = 1 << 17
TILE_SIZE = 1 << 15
SHARD_SIZE = 1 << 18


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text or b"", shingle_words) for text in texts.to_pylist()],
        pa.int64(),
    )


def _partition_by_popcounts(
    tile: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a tile into subtiles by the popcounts of each fingerprint's four 16-bit blocks.

    Return the fingerprints sorted by subtile, and each subtile's four popcounts and size.
    """
    popcounts = np.bitwise_count(tile.view(np.uint16)).view(np.uint32)
    distinct, sizes = np.unique(popcounts, return_counts=True)
    return (
        tile[np.argsort(popcounts)],
        distinct.view(np.int8).reshape(-1, 4).T.copy(),
        sizes,
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs from two tiles within Hamming distance ``radius``, in batches of bounded size."""
    left, left_popcounts, left_sizes = _partition_by_popcounts(left)
    right, right_popcounts, right_sizes = _partition_by_popcounts(right)
    for subtile, (start, end) in enumerate(pairwise([0, *np.cumsum(left_sizes)])):
        is_candidate = (
            np.abs(right_popcounts - left_popcounts[:, subtile, None]).sum(
                axis=0, dtype=np.int8
            )
            <= radius
        )
        candidates = right[np.repeat(is_candidate, right_sizes)]
        batch_size = max(COMPARISONS_PER_BATCH // max(len(candidates), 1), 1)
        for batch_start in range(start, end, batch_size):
            batch = left[batch_start : min(batch_start + batch_size, end)]
            matches = np.flatnonzero(
                np.bitwise_count(batch[:, None] ^ candidates) <= radius
            )
            if len(matches):
                yield batch[matches // len(candidates)], candidates[
                    matches % len(candidates)
                ]


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes


def _spanning_forest_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Reduce the matching pairs of two tiles to a spanning forest (fewer edges than fingerprints) by union-find."""
    nodes = np.unique(np.concatenate([left, right]))
    parent = np.arange(len(nodes))
    for endpoints in _find_pairs_within_radius(left, right, radius):
        a, b = np.searchsorted(nodes, endpoints)
        while len(a):
            a = _find_roots(parent, a)
            b = _find_roots(parent, b)
            a, b = a[a != b], b[a != b]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {
            "a": nodes[non_roots].view(np.int64),
            "b": nodes[_find_roots(parent, non_roots)].view(np.int64),
        }
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["left"], batch["right"], strict=True):
            yield _spanning_forest_edges(
                *(tile.values.to_numpy().view(np.uint64) for tile in pair), radius
            )


def _assign_shards(n_fingerprints: int, radius: int, shard_size: int) -> Column:
    """Return the ids of the shards in which a fingerprint is tiled.

    Two fingerprints within ``radius`` bits agree on at least one of any ``radius + 1`` disjoint bit fields, so using
    each field as a shard key guarantees that they share a shard. The fields widen as the corpus grows, which keeps the
    comparisons per fingerprint roughly constant. A small corpus is cheaper to process as a single shard.
    """
    width = min(
        (n_fingerprints // shard_size).bit_length(),
        FINGERPRINT_BITS // (radius + 1),
        FINGERPRINT_BITS // 2,
    )
    if 1 << width <= radius + 1:
        return array(lit(0))
    fields = (
        shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1)
        for i in range(radius + 1)
    )
    return array(*(field + (i << width) for i, field in enumerate(fields)))


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all fingerprint pairs within ``radius`` bits.

    ``fingerprints`` holds distinct values of ``fingerprint`` and is read several times. ``tile_size`` and
    ``shard_size`` control how the work is partitioned and do not affect the components.
    """
    shards = _assign_shards(fingerprints.count(), radius, shard_size)
    sharded = fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(shards).alias("shard"),
    )
    tile_counts = create_scratch_table(
        sharded.groupBy("shard", "ones").agg(
            ceil(count("*") / tile_size).alias("parts")
        )
    )
    join_key = struct("shard", "ones")
    with_counts = with_lookup_column(
        sharded,
        join_key,
        tile_counts.select(join_key, "parts"),
        "parts",
        col("fingerprint"),
    )
    by_tile = with_counts.groupBy(
        "shard", "ones", pmod(xxhash64("fingerprint"), col("parts")).alias("part")
    )
    tiles = create_scratch_table(by_tile.agg(collect_list("fingerprint").alias("left")))
    right_tiles = tiles.toDF("shard", "other_ones", "other_part", "right")
    tile_pairs = (
        tiles.withColumn("other_ones", explode(sequence("ones", col("ones") + radius)))
        .join(tile_counts.toDF("shard", "other_ones", "parts"), ["shard", "other_ones"])
        .withColumn("other_part", explode(sequence(lit(0), col("parts") - 1)))
        .where("other_ones > ones OR other_part >= part")
        .join(right_tiles, ["shard", "other_ones", "other_part"])
    )
    # Tile pairs are small but CPU-intensive, so set the partition count explicitly to stop AQE coalescing by size.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = tile_pairs.repartition(
        num_partitions, "shard", "ones", "part", "other_ones", "other_part"
    ).select("left", "right")
    return repartitioned.mapInArrow(
        partial(_compare_tiles, radius=radius), "a bigint, b bigint"
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``, a struct of its group's smallest key and row count."""
    simhash = make_batched_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(col("text").cast("binary"))
    hashed_docs = create_scratch_table(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    fingerprints = create_scratch_table(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
    )
    fingerprint_col = col("fingerprint")
    components = connected_components(link_fingerprints(fingerprints, radius))
    labelled = with_lookup_column(
        fingerprints, fingerprint_col, components, "component", fingerprint_col
    )
    labelled = create_scratch_table(
        labelled.withColumn("component", coalesce("component", fingerprint_col))
    )
    group_stats = struct(F.min("first").alias("first"), F.sum("rows").alias("rows"))
    groups = create_scratch_table(
        labelled.groupBy("component")
        .agg(group_stats.alias("group"))
        .where("group.rows > 1")
    )
    members = with_lookup_column(
        labelled, col("component"), groups, "group", fingerprint_col
    ).where("group IS NOT NULL")
    grouped = with_lookup_column(
        hashed_docs,
        fingerprint_col,
        create_scratch_table(members.select(fingerprint_col, "group")),
        "group",
        col("key"),
    )
    singleton_group = struct(
        col("key").alias("first"), lit(1).cast("long").alias("rows")
    )
    return grouped.withColumn("group", coalesce("group", singleton_group))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` and ``group_size`` for each row.

    The full text is hashed, with A-Z lowercased. A text shorter than a shingle forms a single shingle, and a null or
    blank text has fingerprint 0. Documents are linked if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id in the connected component. Each row counts as a document, even if its id is
    duplicated. Rows with null ids are grouped too; ``component_id`` is null only if all ids in the group are null.
    """

    def extract_doc_id(key: Column) -> Column:
        return when(~key["unnamed"], key["id"])

    return _group_near_duplicates(docs, shingle_words, radius).select(
        extract_doc_id(col("key")).alias("doc_id"),
        "fingerprint",
        extract_doc_id(col("group.first")).alias("component_id"),
        col("group.rows").alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``: the one with the smallest id, with all its columns.

    Null ids sort last. Ties on id are broken by a hash of the text and then by a hash of the other columns.
    """
    key_counts = (
        _group_near_duplicates(docs, shingle_words, radius)
        .where("group.rows > 1")
        .groupBy("key", "group")
        .count()
    )
    is_first = col("key") == col("group.first")
    # The keys to drop, plus a group's first key only if several rows share it and need a tie-break.
    duplicate_keys = create_scratch_table(
        key_counts.where(~is_first | (col("count") > 1)).select(
            "key", is_first.alias("tied")
        )
    )
    tied_col = temp_column_name()
    rank_col = temp_column_name()
    flagged = with_lookup_column(
        docs, document_key(), duplicate_keys, tied_col, col("doc_id")
    )
    deduplicated = flagged.where(col(tied_col).isNull()).drop(tied_col)
    if duplicate_keys.where("tied").isEmpty():
        return deduplicated
    row_hash = xxhash64(struct("*").cast("string"))
    ranked = flagged.where(tied_col).withColumn(rank_col, row_hash)
    ranked = ranked.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(document_key()).orderBy(rank_col)),
    )
    return deduplicated.union(ranked.where(col(rank_col) == 1).drop(tied_col, rank_col))
