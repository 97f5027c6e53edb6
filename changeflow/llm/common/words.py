"""Vectorized tokenization of texts into arrays of word offsets and 64-bit hashes.

A word is a run of letters, digits and combining marks in any script, compared in lowercase.
"""

import sys
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd

from changeflow.llm.common.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    chunk_by_size,
    ranges,
    splitmix64,
)

# Unicode has no letters or digits beyond its first four planes.
_MAX_WORD_CODE_POINT = 0x3FFFF
_CHARACTERS_PER_BATCH = 256 * 1024


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``k`` is ``characters[starts[k]:ends[k]]``. Text ``i`` starts at word ``offsets[i]``.
    """

    characters: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenize texts into words. In ``characters``, each text is followed by a newline."""
        characters = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        lowercase = _build_character_table()[0][characters]
        boundaries = np.flatnonzero(np.diff(lowercase != 0, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        hashes = np.empty(len(starts), np.uint64)
        for chunk in chunk_by_size(
            np.diff(starts, append=len(lowercase)), _CHARACTERS_PER_BATCH
        ):
            start = starts[chunk.start]
            end = ends[chunk.stop - 1]
            hashes[chunk] = _hash_words(lowercase[start:end], starts[chunk] - start)
        return cls(
            characters,
            text_starts,
            starts,
            ends,
            hashes,
            starts.searchsorted(text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_sequence_ids(self.counts)

    def with_letters(self) -> "Words":
        """Drop words that contain no letters, such as numbers."""
        is_letter = _build_character_table()[1][self.characters]
        return self._only(
            np.flatnonzero(np.logical_or.reduceat(is_letter, self.starts))
        )

    def distinct(self) -> tuple[np.ndarray, "Words"]:
        """Return each word's index among the distinct words, and their first occurrences."""
        codes = pd.factorize(self.hashes)[0]
        return codes, self._only(
            np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        )

    def spaced(self) -> np.ndarray:
        """Return the lowercase code points of the words, each word padded with a space per side."""
        lengths = self.ends - self.starts + 2
        lowercase = _build_character_table()[0][
            self.characters[ranges(self.starts - 1, lengths)]
        ]
        return np.maximum(lowercase, ord(" "))

    def strings(self) -> list[str]:
        """Return the words as lowercase strings."""
        return self.spaced().tobytes().decode("utf-32-le").split()

    def pick(self, indices: np.ndarray) -> "Words":
        """Select the words at ``indices``, which may be in any order, as a single sequence."""
        return replace(
            self,
            starts=self.starts[indices],
            ends=self.ends[indices],
            hashes=self.hashes[indices],
            offsets=np.array([0, len(indices)]),
        )

    def _only(self, indices: np.ndarray) -> "Words":
        return replace(self.pick(indices), offsets=indices.searchsorted(self.offsets))


@dataclass(frozen=True)
class CodedTexts:
    """Texts dictionary-encoded to save memory: each word is an index into ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: Words

    @classmethod
    def of(cls, texts: Sequence[str]) -> "CodedTexts":
        """Encode the words that contain at least one letter."""
        vocab: dict[str, int] = {}
        codes = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for chunk in chunk_by_size(
            [len(text) for text in texts], 4 * _CHARACTERS_PER_BATCH
        ):
            words = Words.of(texts[chunk]).with_letters()
            local_codes, distinct_words = words.distinct()
            global_codes = [
                vocab.setdefault(word, len(vocab)) for word in distinct_words.strings()
            ]
            codes.append(np.array(global_codes, np.int32)[local_codes])
            counts.append(words.counts)
        return cls(
            np.concatenate(codes),
            lengths_to_offsets(np.concatenate(counts)),
            Words.of(list(vocab)),
        )


def extract_subword_features(
    words: Words,
    prefix_sizes: Iterable[int],
    suffix_sizes: Iterable[int],
    ngram_sizes: Iterable[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hashes for all prefixes, suffixes and n-grams of the given sizes."""
    lengths = words.ends - words.starts
    padded_chars = words.spaced()
    offsets = lengths_to_offsets(lengths + 2)
    powers = _hash_powers(len(padded_chars))
    sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(padded_chars * powers[:-1])]
    )
    word_indices, hashes = [], []

    def add_features(indices: np.ndarray, starts: np.ndarray, length: int) -> None:
        word_indices.append(indices)
        hashes.append(
            _normalize_hash_offsets(
                sums[starts + length] - sums[starts], starts, powers
            )
        )

    # Affixes include the adjacent space to distinguish them from the same n-gram inside a word.
    for length in prefix_sizes:
        eligible = np.flatnonzero(lengths >= length)
        add_features(eligible, offsets[eligible], length + 1)
    for length in suffix_sizes:
        eligible = np.flatnonzero(lengths >= length)
        add_features(eligible, offsets[eligible + 1] - length - 1, length + 1)
    for length in ngram_sizes:
        counts = np.maximum(lengths - length + 1, 0)
        add_features(
            lengths_to_sequence_ids(counts), ranges(offsets[:-1] + 1, counts), length
        )
    return np.concatenate(word_indices), np.concatenate(hashes)


def _hash_words(lowercase: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash per word. Separators are zero, so they do not affect the hash."""
    powers = _hash_powers(len(lowercase))
    return _normalize_hash_offsets(
        np.add.reduceat(lowercase * powers[:-1], starts), starts, powers
    )


def _hash_powers(max_exponent: int) -> np.ndarray:
    factors = np.full(max_exponent + 1, GOLDEN_GAMMA)
    factors[0] = 1
    return np.cumprod(factors, out=factors)


def _normalize_hash_offsets(
    sums: np.ndarray, starts: np.ndarray, powers: np.ndarray
) -> np.ndarray:
    """Convert polynomial sums to hashes that are independent of their start offsets."""
    inverse = np.uint64(pow(int(powers[-1]), -1, 2**64))
    return splitmix64(sums * powers[len(powers) - 1 - starts] * inverse)


@cache
def _build_character_table() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookups: lowercase form (zero for non-word characters) and letter flag."""
    lowercase = np.zeros(sys.maxunicode + 1, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code, character in enumerate(map(chr, range(_MAX_WORD_CODE_POINT + 1))):
        if (category := unicodedata.category(character)[0]) in "LMN":
            lowercase[code], is_letter[code] = (
                ord(character.lower()[0]),
                category == "L",
            )
    return lowercase, is_letter
