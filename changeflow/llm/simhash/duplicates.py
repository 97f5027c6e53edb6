"""Group documents whose 64-bit SimHash fingerprints are within a small Hamming distance.

The search is exact. If the bits are split into ``max_distance + m`` blocks, fingerprints within
``max_distance`` match on at least ``m`` blocks (Manku, Jain and Das Sarma, 2007). Each combination
of ``m`` blocks forms a trie prefix. Spark distributes the subtries below it, called *buckets*,
across tasks, where each is self-joined.
"""

import math
from collections.abc import Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from changeflow.llm.common.filters import deduplicate_repeated_ids, exclude_doc_ids
from changeflow.llm.common.tasks import select_id_and_text, map_chunks, ship_package
from changeflow.llm.simhash.trie import link_buckets
from changeflow.operators.components import connected_components
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize, materialize_with_stats
from changeflow.runtime.settings import SHUFFLE_PARTITIONS
from changeflow.runtime.sizes import Sized

BITS = 64
SHINGLE_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Number of fingerprints a task joins at a time. Affects performance only, not results.
TRIE_SIZE = 50_000


def simhashes(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each document's ``doc_id`` and its SimHash ``fingerprint`` as a bigint.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes. A text shorter than one shingle is treated as a
    single shingle. Null texts and texts with no words have a fingerprint of zero.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        packed = b"".join(_simhash(text, shingle_words) for text in texts)
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": np.frombuffer(packed, np.int64),
        }

    schema = "doc_id bigint, fingerprint bigint"
    return map_chunks(select_id_and_text(documents), fingerprint_chunk, schema)


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Matches are grouped transitively. All texts with no words form one group. Duplicate rows are
    preserved in the result. Rows with a null id are excluded from matching and have a null
    ``component_id``.
    """
    return hamming_components(
        materialize(simhashes(documents, shingle_words)), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    groups = near_duplicates(documents, shingle_words, max_distance)
    retained_docs = exclude_doc_ids(documents, groups.where("doc_id != component_id"))
    canonical_id_counts = (
        groups.where("doc_id = component_id").groupBy("doc_id").count()
    )
    return deduplicate_repeated_ids(
        retained_docs, canonical_id_counts.where("count > 1")
    )


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = TRIE_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    # Collapse any number of identical fingerprints into a single node before comparing.
    rows_with_id = fingerprints.where(isnotnull("doc_id"))
    nodes = materialize_with_stats(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        _find_spanning_edges(nodes, max_distance, trie_size)
    )
    groups = nodes.rows.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component")
    )
    return join_many_to_one(
        fingerprints, materialize_with_stats(groups), ["fingerprint"]
    ).select(
        "doc_id",
        "fingerprint",
        when(isnotnull("doc_id"), col("component")).alias("component_id"),
    )


def bucket_masks(
    fingerprint_count: int, max_distance: int, trie_size: int
) -> list[int]:
    """Return bitmasks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and wider masks, so a typical bucket stays well below ``trie_size`` and
    the cost per fingerprint stays nearly constant.
    """
    target_bits = min(math.log2(max(1.0, 16 * fingerprint_count / trie_size)), BITS / 2)
    blocks_per_mask = 1
    while BITS * blocks_per_mask / (max_distance + blocks_per_mask) < target_bits:
        blocks_per_mask += 1
    block_count = max_distance + blocks_per_mask
    bounds = [BITS * block // block_count for block in range(block_count + 1)]
    block_masks = [2**end - 2**start for start, end in zip(bounds, bounds[1:])]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, blocks_per_mask)],
        np.uint64,
    )
    return masks.view(np.int64).tolist()


def _find_spanning_edges(nodes: Sized, max_distance: int, trie_size: int) -> DataFrame:
    """Return edges ``(a, b)`` spanning each near-duplicate group, at most one per row of a task."""
    spark = nodes.rows.sparkSession
    ship_package(spark)
    masks = bucket_masks(nodes.row_count, max_distance, trie_size)
    num_partitions = max(
        SHUFFLE_PARTITIONS.of(spark), math.ceil(nodes.row_count / trie_size)
    )

    def join_tries(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids = table["node"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy()
        buckets = fingerprints & table["mask"].to_numpy()
        roots = ids[link_buckets(buckets, fingerprints.view(np.uint64), max_distance)]
        return pa.table({"a": roots[roots != ids], "b": ids[roots != ids]})

    partitioned = _partition_buckets(nodes.rows, masks, num_partitions, trie_size)
    return partitioned.groupBy("mask", "bundle", "tile").applyInArrow(
        join_tries, "a bigint, b bigint"
    )


def _partition_buckets(
    nodes: DataFrame, masks: Sequence[int], num_partitions: int, trie_size: int
) -> DataFrame:
    """Hash-partition small buckets by ``bundle``. Split skewed ones, one ``tile`` per split pair."""
    entries = nodes.withColumn("mask", explode(lit(masks).cast("array<bigint>")))
    entries = entries.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))
    split_counts = entries.groupBy("mask", "bucket").agg(
        ceil(count("*") / trie_size).alias("parts")
    )
    entries = join_many_to_one(
        entries,
        materialize_with_stats(split_counts.where("parts > 1")),
        ["mask", "bucket"],
    )

    num_splits = col("parts")
    is_skewed = isnotnull("parts")
    split_id = pmod(xxhash64("fingerprint"), num_splits)
    other_splits = array_remove(sequence(lit(0), num_splits - 1), split_id)
    tiles = transform(
        other_splits,
        lambda other: greatest(split_id, other) * num_splits + least(split_id, other),
    )
    partition_id = pmod(xxhash64("bucket"), lit(num_partitions))
    return entries.select(
        "fingerprint",
        "node",
        "mask",
        when(is_skewed, col("bucket")).otherwise(partition_id).alias("bundle"),
        explode(when(is_skewed, tiles).otherwise(array(lit(0)))).alias("tile"),
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
