"""Find benchmark leaks by querying the index with every document passage and verifying the hits.

Passages are twice as long as index entries and overlap by half, so any copy of an entry is fully
contained in one passage. The corpus is only scanned, once per index segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    isnotnull,
    length,
    lit,
    regexp_extract,
    struct,
    substr,
)

from changeflow.llm.common.arrays import Windows, ranges, splitmix64
from changeflow.llm.common.tasks import select_id_and_text, map_chunks, filter_by_text
from changeflow.llm.common.words import Words
from changeflow.llm.decontamination.index import (
    ENTRY_WORDS,
    SEGMENT_BYTES,
    DISTINCTIVE_MATCH_WORDS,
    Segment,
    index_segments,
)
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize_with_stats

PASSAGE_WORDS = 2 * ENTRY_WORDS

_METRIC_COLUMNS = ("bm25", "question_overlap", "answer_overlap")
_LEAK_SCHEMA = "doc_id bigint, item_id bigint, " + ", ".join(
    f"{name} double" for name in _METRIC_COLUMNS
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a document leaks a benchmark item.

    A passage retrieves an item if it scores at least ``min_bm25``, a fraction of the item's score
    against itself. An item word overlaps if it is in an n-gram of ``gram_words`` words that also
    occurs in those passages. The item has leaked if its overall overlap ratio reaches
    ``min_overlap``, or if a question or answer of at least ``DISTINCTIVE_MATCH_WORDS`` words
    reaches ``min_part_overlap``. Items shorter than one n-gram never count as leaked.
    """

    min_bm25: float = 0.4
    gram_words: int = 5
    min_overlap: float = 0.5
    min_part_overlap: float = 0.8

    def __post_init__(self):
        if self.min_bm25 <= 0 or self.gram_words < 1:
            raise ValueError("min_bm25 and gram_words must be positive")

    def is_met(self, question_mask: np.ndarray, answer_mask: np.ndarray) -> bool:
        """Return whether the per-word overlap masks meet either overlap threshold."""
        overlap_count = question_mask.sum() + answer_mask.sum()
        distinctive_masks = [
            mask
            for mask in (question_mask, answer_mask)
            if len(mask) >= DISTINCTIVE_MATCH_WORDS
        ]
        return overlap_count >= max(
            1, self.min_overlap * (len(question_mask) + len(answer_mask))
        ) or any(mask.mean() >= self.min_part_overlap for mask in distinctive_masks)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` (the last sentence)."""
    question = regexp_extract("text", r"(?s)^(.*[.!?:]\s+)\S", 1)
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item.

    ``items`` has ``item_id``, ``question`` and ``answer``. The result has ``doc_id``, ``item_id``,
    ``bm25``, ``question_overlap`` and ``answer_overlap``. Matching ignores case and punctuation.
    Null texts are treated as empty, and an empty question or answer has a null overlap. Items are
    deduplicated; duplicate documents produce duplicate rows.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    leaks = spark.createDataFrame([], _LEAK_SCHEMA).limit(0)
    for segment in index_segments(items, segment_bytes):
        search = partial(
            _find_chunk_leaks, shared=spark.sparkContext.broadcast(segment), rule=rule
        )
        leaks = leaks.union(map_chunks(texts, search, _LEAK_SCHEMA))
    return leaks


def flag_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked ``n_items`` and top-scoring leak.

    The leak's metrics and ``item_id`` are null for a clean document. Leaks are joined on ``doc_id``
    alone, so rows with the same ID get the same result and null IDs are reported as clean.
    """
    top_leak = F.max(struct(*_METRIC_COLUMNS, "item_id")).alias("leak")
    leaks = find_leaks(documents, items, rule).groupBy("doc_id")
    leaks = materialize_with_stats(
        leaks.agg(count_distinct("item_id").alias("n_items"), top_leak)
    )
    return join_many_to_one(documents.select("doc_id"), leaks, ["doc_id"]).select(
        "doc_id",
        isnotnull("leak").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "leak.*",
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Drop documents that leak any item, preserving all columns. Documents are not shuffled.

    Each row is evaluated on its own text, regardless of ID. Rows with null or empty text are kept.
    """
    for segment in index_segments(items, segment_bytes):
        broadcast_segment = documents.sparkSession.sparkContext.broadcast(segment)
        documents = filter_by_text(
            documents,
            partial(_uncontaminated_mask, shared=broadcast_segment, rule=rule),
        )
    return documents


def _uncontaminated_mask(
    texts: list[str], shared: Broadcast, rule: LeakRule
) -> np.ndarray:
    contaminated_indices = [
        row_idx for row_idx, _, _ in _find_verified_leaks(texts, shared.value, rule)
    ]
    return ~np.isin(np.arange(len(texts)), contaminated_indices)


def _find_chunk_leaks(chunk: pa.RecordBatch, shared: Broadcast, rule: LeakRule) -> dict:
    leaks = list(_find_verified_leaks(chunk["text"].to_pylist(), shared.value, rule))
    row_indices, item_indices, metrics = zip(*leaks) if leaks else ((), (), ())
    return {
        "doc_id": chunk["doc_id"].take(np.array(row_indices, int)),
        "item_id": shared.value.item_ids.take(np.array(item_indices, int)),
        **{
            name: [values[i] for values in metrics]
            for i, name in enumerate(_METRIC_COLUMNS)
        },
    }


def _find_verified_leaks(
    texts: list[str], segment: Segment, rule: LeakRule
) -> Iterator[tuple[int, int, tuple]]:
    """Yield ``(row index, item index, (score, question overlap, answer overlap))`` per leak."""
    for row_idx, item_idx, score, passage_hashes in _retrieve_candidates(
        Words.of(texts), segment, rule.min_bm25
    ):
        start, answer_start, end = segment.offsets[2 * item_idx : 2 * item_idx + 3]
        overlap_mask = _ngram_overlap_mask(
            segment.hashes[start:end], passage_hashes, rule.gram_words
        )
        part_masks = np.split(overlap_mask, [answer_start - start])
        if rule.is_met(*part_masks):
            yield row_idx, item_idx, (
                score,
                *(mask.mean() if len(mask) else None for mask in part_masks),
            )


def _retrieve_candidates(
    words: Words, segment: Segment, threshold: float
) -> Iterator[tuple[int, int, float, np.ndarray]]:
    """Yield ``(row index, item index, best score, word hashes of matching passages)`` tuples."""
    passages = Windows.over(words.offsets, PASSAGE_WORDS, ENTRY_WORDS)
    term_ids = np.append(
        segment.index.terms.get_indexer(words.hashes), [-1] * PASSAGE_WORDS
    )
    terms = sliding_window_view(term_ids.astype(np.int32), PASSAGE_WORDS)[
        passages.starts
    ]
    terms[np.arange(PASSAGE_WORDS) >= passages.lengths[:, None]] = -1
    terms.sort(axis=1)
    is_new_term = np.diff(terms, axis=1, prepend=np.int32(-1)) != 0
    queries = terms[is_new_term].astype(np.int64), is_new_term.sum(axis=1)
    passage_indices, entries, scores = segment.index.search(*queries, threshold)

    pair_keys = (
        passages.owners[passage_indices] * len(segment.item_ids)
        + segment.item_of_entry[entries]
    )
    order = np.argsort(pair_keys)
    unique_keys, group_starts = np.unique(pair_keys[order], return_index=True)
    for pair_key, hits in zip(unique_keys.tolist(), np.split(order, group_starts[1:])):
        _, starts, lengths = passages.take(passage_indices[hits])
        passage_hashes = words.hashes[ranges(starts, lengths)].reshape(len(hits), -1)
        yield *divmod(pair_key, len(segment.item_ids)), min(
            scores[hits].max(), 1.0
        ), passage_hashes


def _ngram_overlap_mask(
    item_hashes: np.ndarray, passage_hashes: np.ndarray, gram_words: int
) -> np.ndarray:
    """Return a mask of the item words covered by an n-gram that also occurs in a passage."""
    if min(len(item_hashes), passage_hashes.shape[1]) < gram_words:
        return np.zeros(len(item_hashes), bool)
    multipliers = splitmix64(np.arange(1, gram_words + 1, dtype=np.uint64)) | 1
    passage_ngrams = set(
        (sliding_window_view(passage_hashes, gram_words, axis=1) @ multipliers)
        .ravel()
        .tolist()
    )
    is_match = [
        ngram in passage_ngrams
        for ngram in (
            sliding_window_view(item_hashes, gram_words) @ multipliers
        ).tolist()
    ]
    return np.convolve(is_match, np.ones(gram_words, bool))
