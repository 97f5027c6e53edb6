"""A corpus vocabulary, counted with Spark and arranged on a grid for a factorized softmax.

A full softmax per token would be too expensive, so a word is predicted in two steps: its grid row,
then its column (Li et al., "LightRNN", 2016). Frequent words get their own cell. Rarer words share
a cell, splitting its probability in proportion to their counts.

Only the *head*, the most frequent words, is held in memory. The remaining words form the *tail*:
they share a cell in the same way, but their counts are stored in a table.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2

from changeflow.llm.common.tasks import map_partitions
from changeflow.llm.common.words import Words
from changeflow.runtime.scratch import materialize
from changeflow.runtime.sizes import Sized

GRID = 48
TAIL_TOKEN = 0

_WORDS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class Vocabulary:
    """A word-to-token mapping. Token 0 is the tail, followed by head words by descending count.

    Each token has a ``row``, a ``column`` and a log probability within that cell (``in_cell``).
    ``priors[row]`` holds the log priors of all rows, followed by those of that row's columns.
    ``tail`` holds the ``count`` of each ``word`` outside the head, and ``tail_mean`` is their mean.
    """

    hashes: pd.Index
    shares: np.ndarray
    row: np.ndarray
    column: np.ndarray
    in_cell: np.ndarray
    priors: np.ndarray
    tail_mean: float
    tail: Sized | None = None

    @classmethod
    def of(
        cls, hashes: np.ndarray, counts: np.ndarray, tail_total: int, tail_size: int
    ) -> "Vocabulary":
        """Assign words to grid cells by frequency.

        The tail has ``tail_size`` distinct words with ``tail_total`` occurrences. An unseen word is
        treated as one extra tail word with a count of 1.
        """
        order = np.lexsort((hashes, -counts))
        counts = np.concatenate([[tail_total + 1], counts[order]])
        freqs = counts / counts.sum()
        tokens = np.arange(len(counts))
        half = GRID * GRID // 2
        cell = np.where(tokens < half, tokens, half + tokens % half)
        # Fill the grid diagonally so the most frequent words differ in both row and column.
        row = cell % GRID
        column = (cell + cell // GRID) % GRID
        cell_probs = (
            np.bincount(row * GRID + column, freqs, GRID * GRID).reshape(GRID, GRID)
            + 1e-20
        )
        in_cell = np.log(freqs / cell_probs[row, column])
        in_cell[TAIL_TOKEN] -= np.log(tail_size + 1)
        row_probs = cell_probs.sum(axis=1)
        priors = np.log(
            np.hstack([np.tile(row_probs, (GRID, 1)), cell_probs / row_probs[:, None]])
        )
        head_index = pd.Index(hashes[order])
        tail_mean = float((tail_total + 1) / (tail_size + 1))
        return cls(
            head_index,
            freqs,
            row,
            column,
            in_cell,
            priors.astype(np.float32),
            tail_mean,
        )

    def head(self) -> "Vocabulary":
        """Return a copy without the tail table so it can be broadcast."""
        return replace(self, tail=None)

    def tokens(self, words: Words) -> np.ndarray:
        """Return the token id of each word."""
        return self.hashes.get_indexer(words.hashes) + 1


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return the total ``count`` of each hashed ``word`` in the ``text`` column."""

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buffer = []
        for chunk in chunks:
            buffer.append(Words.of(chunk["text"].to_pylist()).hashes)
            if sum(map(len, buffer)) >= _WORDS_PER_BATCH:
                yield _count_hashes(buffer)
                buffer = []
        if buffer:
            yield _count_hashes(buffer)

    partial_counts_df = map_partitions(
        texts_df.select("text"), count_partition, "word bigint, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def build_vocabulary(texts_df: DataFrame, max_words: int) -> Vocabulary:
    """Build a vocabulary with up to ``max_words`` head words, never splitting a frequency bucket."""
    counts_df = materialize(count_words(texts_df))
    bucket = floor(16 * log2("count"))
    # Find the head cutoff from at most a thousand buckets to avoid collecting each task's top words.
    histogram = counts_df.groupBy(bucket).agg(count("*"), F.sum("count")).collect()
    histogram = np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3)
    tail_buckets = histogram[np.cumsum(histogram[:, 1]) > max_words]
    in_head = bucket > int(tail_buckets[:, 0].max(initial=-1))
    head = counts_df.where(in_head).toArrow()
    hashes = head["word"].to_numpy().view(np.uint64)
    _, tail_size, tail_total = tail_buckets.sum(axis=0)
    vocabulary = Vocabulary.of(hashes, head["count"].to_numpy(), tail_total, tail_size)
    return replace(
        vocabulary, tail=Sized.of(counts_df.where(~in_head)) if tail_size else None
    )


def _count_hashes(hashes: list[np.ndarray]) -> dict:
    unique_hashes, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return {"word": unique_hashes.view(np.int64), "count": counts}
