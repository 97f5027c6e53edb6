"""Deduplicate text across a corpus by hashing its paragraphs, lines or sentences.

Each unit is normalized to lowercase words and hashed to 128 bits. Spark finds the earliest document
for each digest, then joins each document to the list of units that first occur in it. All its other
units are duplicates. As a result, even a line shared by a third of the corpus costs only one row
per task. Only very short lines are joined on their digest, to check their document frequency.
"""

from dataclasses import dataclass
from typing import Literal, get_args

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
)

from changeflow.llm.common.arrays import GOLDEN_GAMMA, ranges, splitmix64
from changeflow.llm.common.tasks import map_chunks, sanitize_text
from changeflow.llm.common.words import Words
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize, materialize_with_stats

Unit = Literal["paragraph", "line", "sentence"]
Span = tuple[int, int]

MIN_WORDS = 20
# Lines with fewer words may repeat by chance, so they are removed only if found in enough documents.
MIN_LINE_WORDS = 3
MIN_DOCUMENTS_FOR_SHORT_LINE = 10
# Sentence-ending punctuation: Latin, Devanagari, Arabic and East Asian full-width forms.
SENTENCE_ENDS = ".!?…।؟。！？"

_RESULT_SCHEMA = """
    doc_id bigint, text string, n_removed_chars bigint,
    removed array<struct<start: bigint, end: bigint>>
"""


@dataclass(frozen=True)
class _Units:
    """Unit ``k`` spans the words ``bounds[k]:bounds[k + 1]`` and belongs to text ``owners[k]``."""

    words: Words
    bounds: np.ndarray
    owners: np.ndarray
    unit: Unit

    @classmethod
    def of(cls, words: Words, unit: Unit) -> "_Units":
        newlines = np.flatnonzero(words.characters == ord("\n"))
        unit_starts = words.starts.searchsorted(newlines)
        if unit == "paragraph":
            unit_starts = unit_starts[1:][np.diff(unit_starts) == 0]
        elif unit == "sentence":
            is_terminator = np.isin(
                words.characters, list(map(ord, SENTENCE_ENDS)), kind="sort"
            )
            unit_starts = np.append(
                unit_starts, words.starts.searchsorted(np.flatnonzero(is_terminator))
            )
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[unit_starts] = is_boundary[words.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return cls(
            words, bounds, words.offsets.searchsorted(bounds[:-1], "right") - 1, unit
        )

    def lines(self) -> "_Units":
        """Regroup sentences into full lines. Lines and paragraphs are returned unchanged."""
        return _Units.of(self.words, "line") if self.unit == "sentence" else self

    def digests(self, half: int) -> np.ndarray:
        """Return one 64-bit half of each unit's digest, salted so that unit types stay distinct."""
        salt = get_args(Unit).index(self.unit) << 40
        positions = ranges(salt, np.diff(self.bounds)).view(np.uint64)
        return np.add.reduceat(
            splitmix64(self.words.hashes + (2 * positions + half) * GOLDEN_GAMMA),
            self.bounds[:-1],
        )


def remove_duplicate_spans(
    documents: DataFrame,
    unit: Unit = "sentence",
    min_words: int = MIN_WORDS,
    rank: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_removed_chars`` and ``removed``.

    Paragraphs end at a line with no words. Sentences end at a newline or terminal punctuation, so
    they also catch passages pasted into the middle of a line. The first occurrence of a unit is
    kept, ordered by ascending ``rank`` (an integer, nulls last), then ``doc_id``, then position.
    A run of consecutive duplicates is removed if it has at least ``min_words`` words, which
    preserves phrases that repeat by chance; a value of 1 removes every duplicate. A full line (or
    paragraph, if that is the unit) that duplicates an earlier one is removed regardless of run
    length if it has at least three words or appears in at least ten documents. ``removed`` lists
    the ``start`` and exclusive ``end`` of each removed span, in code points of the original text.

    Null texts stay null. Rows with a null id are excluded from matching and returned unchanged.
    Rows that share an id count as one document, so a duplicate row keeps its text.
    """
    if unit not in get_args(Unit):
        raise ValueError(f"unit must be one of {get_args(Unit)}")
    sort_key = lit(0) if rank is None else coalesce(rank.cast("bigint"), lit(2**63 - 1))
    rows = documents.select(
        col("doc_id").cast("bigint"),
        sanitize_text("text"),
        isnull("text").alias("is_null"),
        sort_key.cast("bigint").alias("rank"),
    )

    def deduplicate_chunk(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].to_pylist()
        removed = [[] for _ in texts]
        units = _Units.of(Words.of(texts), unit)
        for row_index, *offsets in _find_duplicate_runs(
            units, chunk, min_words
        ).tolist():
            removed[row_index].append(_expand_span(texts[row_index], *offsets))
        is_null = chunk["is_null"].to_numpy(zero_copy_only=False)
        return {
            "doc_id": chunk["doc_id"],
            "text": pa.array(
                list(map(_remove_spans, texts, removed)), pa.string(), mask=is_null
            ),
            "n_removed_chars": [
                sum(end - start for start, end in spans) for spans in removed
            ],
            "removed": removed,
        }

    rows_with_id = rows.where(isnotnull("doc_id"))
    first_occurrences = _find_first_occurrences(
        rows_with_id, unit, ranked=rank is not None
    )
    common_lines = _find_common_short_lines(rows_with_id, unit).hint("merge")
    joined = rows.join(first_occurrences, "doc_id", "left").join(
        common_lines, "doc_id", "left"
    )
    return map_chunks(joined, deduplicate_chunk, _RESULT_SCHEMA)


def _find_first_occurrences(rows: DataFrame, unit: Unit, ranked: bool) -> DataFrame:
    """Return ``firsts`` per ``doc_id``: low digest halves of units and lines first seen there."""

    def hash_units(chunk: pa.RecordBatch) -> dict:
        units = _Units.of(Words.of(chunk["text"].to_pylist()), unit)
        levels = [units, units.lines()] if unit == "sentence" else [units]
        row_indices = np.concatenate([level.owners for level in levels])
        return {
            "low": np.concatenate([level.digests(0) for level in levels]).view(
                np.int64
            ),
            "high": np.concatenate([level.digests(1) for level in levels]).view(
                np.int64
            ),
            "doc_id": chunk["doc_id"].take(row_indices),
            "rank": chunk["rank"].take(row_indices),
        }

    digests = map_chunks(
        rows, hash_units, "low bigint, high bigint, doc_id bigint, rank bigint"
    )
    # A numeric min uses hash aggregation, whereas a struct min requires sort aggregation.
    first_doc_id = (
        F.min(struct("rank", "doc_id"))["doc_id"] if ranked else F.min("doc_id")
    )
    first_occurrences = digests.groupBy("low", "high").agg(first_doc_id.alias("doc_id"))
    # A document's digests span all partitions, so partial aggregation would only build tiny lists.
    by_document = first_occurrences.repartition("doc_id").groupBy("doc_id")
    return by_document.agg(collect_list("low").alias("firsts"))


def _find_common_short_lines(rows: DataFrame, unit: Unit) -> DataFrame:
    """Return ``common`` per ``doc_id``: low digest halves of its widely shared short lines."""

    def hash_short_lines(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"].to_pylist())
        lines = _Units.of(words, "line" if unit == "sentence" else unit)
        is_short = np.diff(lines.bounds) < MIN_LINE_WORDS
        return {
            "low": lines.digests(0)[is_short].view(np.int64),
            "high": lines.digests(1)[is_short].view(np.int64),
            "doc_id": chunk["doc_id"].take(lines.owners[is_short]),
        }

    digests = materialize(
        map_chunks(rows, hash_short_lines, "low bigint, high bigint, doc_id bigint")
    )
    doc_counts = digests.distinct().groupBy("low", "high").count()
    common_lines = materialize_with_stats(
        doc_counts.where(col("count") >= MIN_DOCUMENTS_FOR_SHORT_LINE).drop("count")
    )
    by_document = join_many_to_one(
        digests, common_lines, ["low", "high"], "inner"
    ).groupBy("doc_id")
    return by_document.agg(collect_set("low").alias("common"))


def _build_unit_keys(units: _Units) -> pd.Series:
    """Build integer keys that match for identical units within the same row."""
    return pd.Series(units.digests(0) + units.owners.view(np.uint64) * GOLDEN_GAMMA)


def _is_listed(keys: pd.Series, digest_lists: pa.ListArray) -> np.ndarray:
    row_indices = pc.list_parent_indices(digest_lists).to_numpy().astype(np.uint64)
    listed_keys = (
        pc.list_flatten(digest_lists).to_numpy().view(np.uint64)
        + row_indices * GOLDEN_GAMMA
    )
    return keys.isin(listed_keys).to_numpy()


def _is_duplicate(keys: pd.Series, chunk: pa.RecordBatch) -> np.ndarray:
    return keys.duplicated().to_numpy() | ~_is_listed(keys, chunk["firsts"])


def _in_duplicate_line(units: _Units, chunk: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the units whose entire line should be removed."""
    lines = units.lines()
    keys = _build_unit_keys(lines)
    is_eligible = (np.diff(lines.bounds) >= MIN_LINE_WORDS) | _is_listed(
        keys, chunk["common"]
    )
    should_remove = is_eligible & _is_duplicate(keys, chunk)
    return should_remove[lines.bounds.searchsorted(units.bounds[:-1], "right") - 1]


def _find_run_boundaries(units: _Units, mask: np.ndarray) -> np.ndarray:
    """Return the unit indices where a text starts or the mask changes, plus the final end index."""
    return np.flatnonzero(np.diff(2 * units.owners + mask, prepend=-1, append=-1))


def _find_duplicate_runs(
    units: _Units, chunk: pa.RecordBatch, min_words: int
) -> np.ndarray:
    """Return the row index of each run to remove and the offsets of the gaps around its words."""
    is_duplicate = _is_duplicate(_build_unit_keys(units), chunk)
    run_bounds = _find_run_boundaries(units, is_duplicate)
    in_long_run = np.repeat(
        np.diff(units.bounds[run_bounds]) >= min_words, np.diff(run_bounds)
    )
    should_remove = (is_duplicate & in_long_run) | _in_duplicate_line(units, chunk)
    should_remove &= (
        chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)[units.owners]
    )

    run_bounds = _find_run_boundaries(units, should_remove)
    start_word = units.bounds[run_bounds[:-1]]
    end_word = units.bounds[run_bounds[1:]]
    run_mask = should_remove[run_bounds[:-1]]
    rows = units.owners[run_bounds[:-1]][run_mask]
    start_word = start_word[run_mask]
    end_word = end_word[run_mask]

    words = units.words
    text_start = words.text_starts[rows]
    text_end = words.text_starts[rows + 1] - 1
    previous_end = np.maximum(np.append(0, words.ends)[start_word], text_start)
    next_start = np.minimum(
        np.append(words.starts, len(words.characters))[end_word], text_end
    )
    gaps = (
        np.stack(
            [
                previous_end,
                words.starts[start_word],
                words.ends[end_word - 1],
                next_start,
            ]
        )
        - text_start
    )
    return np.vstack([rows, gaps]).T


def _expand_span(
    text: str, previous_end: int, start: int, end: int, next_start: int
) -> Span:
    """Expand a span of words to include its punctuation and trailing whitespace.

    A span of full lines includes the final newline. A span that starts mid-line excludes it.
    """
    start = _find_unit_boundary(text, previous_end, start) if previous_end else 0
    stop = (
        _find_unit_boundary(text, end, next_start)
        if next_start < len(text)
        else len(text)
    )
    if start and text[start - 1] != "\n" and "\n" in text[end:stop]:
        stop = text.index("\n", end)
    return start, stop


def _find_unit_boundary(text: str, start: int, end: int) -> int:
    """Find the split point in the gap between two units: after its last newline, else last space."""
    return text.rfind("\n", start, end) + 1 or text.rfind(" ", start, end) + 1 or end


def _remove_spans(text: str, spans: list[Span]) -> str:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[0::2], offsets[1::2]))
