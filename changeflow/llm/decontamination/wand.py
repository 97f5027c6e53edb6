"""Inverted index with batched block-max WAND search (Ding and Suel, 2011).

All posting lists are split at the same entry IDs, as in Dimopoulos, Nepomnyachiy and Suel (2013).
A query's upper bound in a block is therefore the sum of its terms' block maxima, and most blocks
are skipped without reading a posting. In the remaining blocks, WAND's cursors move from pivot to
pivot. A *search* is one (query, block) pair, and all searches in a batch advance in lockstep.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from changeflow.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    chunk_by_size,
    ranges,
)

BLOCK_ENTRIES = 4

# The most frequent terms occur in most blocks, so their maxima are stored as a dense matrix.
_COMMON_TERMS = 128
_CELLS_PER_BATCH = 250_000
# Upper bounds are summed in single precision and must never fall below a true score.
_SCORE_TOLERANCE = 1e-4

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index of postings ``(entries, impacts)``, sorted by term and entry.

    Term IDs are assigned in descending order of frequency. A *run* is the postings of one term in
    one block: ``run_keys`` encodes its term and block as one integer, ``run_starts`` holds the
    offset of its first posting, and ``term_runs`` holds the offset of each term's first run.
    """

    terms: pd.Index
    entries: np.ndarray
    impacts: np.ndarray
    run_keys: pd.Index
    run_starts: np.ndarray
    run_maxima: np.ndarray
    term_runs: np.ndarray
    common_maxima: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> "BlockMaxIndex":
        """Build an index from non-empty parallel arrays of term hashes, entry IDs and impacts."""
        hashes, counts = np.unique(terms, return_counts=True)
        vocabulary = pd.Index(hashes[np.argsort(-counts, kind="stable")])
        term_ids = vocabulary.get_indexer(terms)
        order = np.lexsort((entries, term_ids))
        entries, impacts = entries[order], impacts[order]

        block_count = entries.max() // BLOCK_ENTRIES + 1
        keys = term_ids[order] * block_count + entries // BLOCK_ENTRIES
        keys, starts = np.unique(keys, return_index=True)
        maxima = np.maximum.reduceat(impacts, starts)
        term_runs = keys.searchsorted(np.arange(len(vocabulary) + 1) * block_count)
        common_maxima = np.zeros((_COMMON_TERMS, block_count), np.float32)
        common_maxima.ravel()[keys[keys < common_maxima.size]] = maxima[
            keys < common_maxima.size
        ]
        starts = np.append(starts, len(entries))
        return cls(
            vocabulary,
            entries,
            impacts,
            pd.Index(keys),
            starts,
            maxima,
            term_runs,
            common_maxima,
        )

    @property
    def block_count(self) -> int:
        """The number of blocks in the index."""
        return self.common_maxima.shape[1]

    def search(self, terms: np.ndarray, lengths: np.ndarray, threshold: float) -> Hits:
        """Return query, entry and score arrays for pairs whose summed impacts reach ``threshold``.

        Query ``i`` is the next ``lengths[i]`` values of ``terms``, which must be distinct term IDs.
        ``threshold`` must be positive.
        """
        offsets = lengths_to_offsets(lengths)
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_batch in chunk_by_size(lengths + self.block_count, _CELLS_PER_BATCH):
            bounds = self._bounds(
                terms[offsets[query_batch.start] : offsets[query_batch.stop]],
                lengths[query_batch],
            )
            queries, blocks = np.nonzero(bounds >= threshold - _SCORE_TOLERANCE)
            queries = queries + query_batch.start
            for search_batch in chunk_by_size(lengths[queries], _CELLS_PER_BATCH):
                query_lengths = lengths[queries[search_batch]]
                searches = lengths_to_sequence_ids(query_lengths)
                keys = (
                    terms[ranges(offsets[queries[search_batch]], query_lengths)]
                    * self.block_count
                )
                runs = self.run_keys.get_indexer(keys + blocks[search_batch][searches])
                searches = searches[runs >= 0]
                runs = runs[runs >= 0]
                for matched_searches, entries, scores in self._wand(
                    searches, runs, threshold
                ):
                    hits.append(
                        (queries[search_batch][matched_searches], entries, scores)
                    )
        return tuple(map(np.concatenate, zip(*hits)))

    def _bounds(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the score upper bound for each ``[query, block]``."""
        queries = lengths_to_sequence_ids(lengths)
        is_common = terms < _COMMON_TERMS
        has_term = np.zeros((len(lengths), _COMMON_TERMS), np.float32)
        has_term[queries[is_common], terms[is_common]] = 1
        bounds = has_term @ self.common_maxima

        queries = queries[~is_common]
        terms = terms[~is_common]
        run_counts = self.term_runs[terms + 1] - self.term_runs[terms]
        runs = ranges(self.term_runs[terms], run_counts)
        flat_indices = queries.repeat(run_counts) * self.block_count
        flat_indices += self.run_keys.values[runs] % self.block_count
        return bounds + np.bincount(
            flat_indices, self.run_maxima[runs], bounds.size
        ).reshape(bounds.shape)

    def _wand(
        self, searches: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Advance one cursor per run, yielding hits until no search has a pivot left."""
        cursors = self.run_starts[runs]
        while len(cursors):
            order = np.argsort(
                searches * BLOCK_ENTRIES + self.entries[cursors] % BLOCK_ENTRIES
            )
            searches = searches[order]
            runs = runs[order]
            cursors = cursors[order]
            current_entries = self.entries[cursors]
            is_first = np.diff(searches, prepend=-1) != 0
            group_starts = np.flatnonzero(is_first)
            group_ids = np.cumsum(is_first) - 1

            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            cum_bounds = np.cumulative_sum(self.run_maxima[runs], include_initial=True)
            is_candidate = (
                cum_bounds[1:] - cum_bounds[group_starts][group_ids]
                >= threshold - _SCORE_TOLERANCE
            )
            no_pivot = np.iinfo(current_entries.dtype).max
            pivots = np.minimum.reduceat(
                np.where(is_candidate, current_entries, no_pivot), group_starts
            )

            # Score the pivot if no cursor lags behind it. Otherwise advance lagging cursors to it.
            is_aligned = current_entries[group_starts] == pivots
            is_scored = is_aligned[group_ids] & (current_entries == pivots[group_ids])
            scores = np.bincount(
                group_ids[is_scored],
                self.impacts[cursors[is_scored]],
                len(group_starts),
            )
            is_hit = scores >= threshold
            yield searches[group_starts[is_hit]], pivots[is_hit], scores[is_hit]

            is_active = pivots[group_ids] != no_pivot
            targets = pivots[group_ids[is_active]] + is_aligned[group_ids[is_active]]
            searches = searches[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]
            has_postings = self._skip_to(targets, cursors, self.run_starts[runs + 1])
            searches = searches[has_postings]
            runs = runs[has_postings]
            cursors = cursors[has_postings]

    def _skip_to(
        self, targets: np.ndarray, cursors: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Advance cursors in place to or past their targets. Return a mask of unexhausted ones."""
        lagging = np.flatnonzero(self.entries[cursors] < targets)
        while len(lagging):
            cursors[lagging] += 1
            lagging = lagging[cursors[lagging] < ends[lagging]]
            lagging = lagging[self.entries[cursors[lagging]] < targets[lagging]]
        return cursors < ends
