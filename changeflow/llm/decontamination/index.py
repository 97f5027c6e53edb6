"""BM25 index of a benchmark, with weights computed in Spark and collected in size-based segments.

Each item is indexed as *entries* of at most ``ENTRY_WORDS`` words. The full item is indexed, and
its question and answer are also indexed separately if long enough to be distinctive. Term weights
are normalized per entry, so a passage containing the whole entry scores 1 regardless of length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    col,
    concat_ws,
    count,
    explode,
    lit,
    log1p,
    pmod,
    posexplode,
    size,
    trim,
    xxhash64,
)

from changeflow.llm.common.arrays import Windows, lengths_to_offsets, ranges
from changeflow.llm.common.tasks import map_chunks, sanitize_text
from changeflow.llm.common.words import Words
from changeflow.llm.decontamination.wand import BlockMaxIndex
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize, materialize_with_stats

ENTRY_WORDS = 64
DISTINCTIVE_MATCH_WORDS = 13
# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
# Bytes of item data per segment. A segment's index takes about ten times as much in each worker.
SEGMENT_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Segment:
    """A subset of benchmark items and its index. Entry ``e`` belongs to item ``item_of_entry[e]``.

    The word hashes of item ``i`` are ``hashes[offsets[2 * i]:offsets[2 * i + 2]]``, and its answer
    starts at ``offsets[2 * i + 1]``.
    """

    index: BlockMaxIndex
    item_of_entry: np.ndarray
    item_ids: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray


def index_segments(
    items: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> Iterator[Segment]:
    """Index rows of ``item_id``, ``question`` and ``answer`` using global BM25 statistics."""
    items = items.select(
        col("item_id").cast("bigint"),
        sanitize_text("question"),
        sanitize_text("answer"),
    )
    items = materialize_with_stats(
        items.distinct().withColumn("item", xxhash64("item_id", "question", "answer"))
    )
    postings = materialize(
        _compute_term_impacts(materialize(_split_into_entries(items.rows)))
    )
    segment_count = math.ceil(items.size_bytes / segment_bytes)
    for segment_id in range(segment_count):
        in_segment = pmod("item", lit(segment_count)) == segment_id
        if (segment_postings := postings.where(in_segment).toArrow()).num_rows:
            yield _build_segment(
                items.rows.where(in_segment).toArrow().sort_by("item"), segment_postings
            )


def _split_into_entries(items: DataFrame) -> DataFrame:
    def build_entries(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"].to_pylist())
        windows = Windows.over(words.offsets, ENTRY_WORDS, ENTRY_WORDS // 2)
        parts = chunk["part"].to_numpy()[windows.owners]
        should_index = (parts == 0) | (windows.lengths >= DISTINCTIVE_MATCH_WORDS)
        text_indices, starts, lengths = windows.take(should_index)
        terms = words.hashes[ranges(starts, lengths)].view(np.int64)
        return {
            "item": chunk["item"].take(text_indices),
            "entry": 3 * (starts - words.offsets[text_indices]) + parts[should_index],
            "terms": pa.ListArray.from_arrays(lengths_to_offsets(lengths), terms),
        }

    full_text = trim(concat_ws(" ", "question", "answer"))
    parts = array_distinct(array(full_text, trim("question"), trim("answer")))
    texts = items.select("item", posexplode(parts).alias("part", "text"))
    return map_chunks(
        texts, build_entries, "item bigint, entry bigint, terms array<bigint>"
    )


def _compute_term_impacts(entries: DataFrame) -> DataFrame:
    """Compute the normalized BM25 weight (``impact``) per ``item``, ``entry`` and ``term``."""
    entries = entries.withColumn("length", size("terms"))
    entry_count, mean_length = entries.agg(count("*"), avg("length")).first()
    by_term = entries.select(explode(array_distinct("terms")).alias("term")).groupBy(
        "term"
    )
    idf = log1p((entry_count - count("*") + 0.5) / (count("*") + 0.5)).alias("rarity")

    postings = entries.withColumn("term", explode(array_distinct("terms")))
    postings = join_many_to_one(
        postings, materialize_with_stats(by_term.agg(idf)), ["term"], "inner"
    )
    term_freq = col("length") - size(array_remove("terms", col("term")))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / lit(mean_length))
    weight = col("rarity") * term_freq * (BM25_K1 + 1) / (term_freq + length_norm)
    weighted_df = postings.select("item", "entry", "term", weight.alias("weight"))
    impact = col("weight") / F.sum("weight").over(Window.partitionBy("item", "entry"))
    return weighted_df.select("item", "entry", "term", impact.alias("impact"))


def _build_segment(items: pa.Table, postings: pa.Table) -> Segment:
    item_idx = items["item"].to_numpy().searchsorted(postings["item"].to_numpy())
    keys, entry_ids = np.unique(
        item_idx << 32 | postings["entry"].to_numpy(), return_inverse=True
    )
    terms = postings["term"].to_numpy().view(np.uint64)
    index = BlockMaxIndex.of(terms, entry_ids, postings["impact"].to_numpy())
    qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
    words = Words.of([text for pair in qa_pairs for text in pair])
    item_ids = items["item_id"].combine_chunks()
    return Segment(index, keys >> 32, item_ids, words.hashes, words.offsets)
