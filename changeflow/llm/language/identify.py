"""Train a language tagger and apply it to whole documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.llm.common.arrays import sum_rows_by_group
from changeflow.llm.common.tasks import select_id_and_text, map_chunks, filter_by_text
from changeflow.llm.common.training import SampleLimits, sample_texts
from changeflow.llm.common.words import Words
from changeflow.llm.language.tagger import LanguageTagger

UNDETERMINED = "und"
TRAINING_SAMPLE_LIMITS = SampleLimits(texts_per_label=1000, total_bytes=12_000_000)


def fit_language_tagger(
    documents: DataFrame,
    label_col: str = "lang",
    limits: SampleLimits = TRAINING_SAMPLE_LIMITS,
) -> LanguageTagger:
    """Fit a tagger on a bounded, deduplicated sample of the texts labeled in ``label_col``."""
    return LanguageTagger.fit(*sample_texts(documents, label_col, limits))


def identify_languages(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score``, ``n_words`` and ``n_switches``.

    ``lang_pred`` is the language with the largest expected share of word characters, and ``score``
    is that share. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the tagger has no languages.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)
    label_names = np.array([UNDETERMINED, *tagger.languages])

    def identify_chunk(chunk: pa.RecordBatch) -> dict:
        words, marginals = _tagged(chunk["text"].to_pylist(), broadcast_tagger.value)
        doc_indices = words.owners
        labels = marginals.argmax(axis=1)
        shares = _compute_language_shares(words, marginals)
        switch_doc_indices = doc_indices[1:][
            (labels[1:] != labels[:-1]) & (doc_indices[1:] == doc_indices[:-1])
        ]
        return {
            "doc_id": chunk["doc_id"],
            "lang_pred": label_names[shares.argmax(axis=1)],
            "score": shares.max(axis=1),
            "n_words": words.counts,
            "n_switches": np.bincount(switch_doc_indices, minlength=len(chunk)),
        }

    schema = "doc_id bigint, lang_pred string, score double, n_words bigint, n_switches bigint"
    return map_chunks(select_id_and_text(documents), identify_chunk, schema)


def language_spans(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``lang`` for each span of same-language words.

    Offsets are zero-based code points, and ``end`` is exclusive. Texts without letters have no spans.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)
    label_names = np.array([UNDETERMINED, *tagger.languages])

    def find_spans(chunk: pa.RecordBatch) -> dict:
        words, marginals = _tagged(chunk["text"].to_pylist(), broadcast_tagger.value)
        doc_indices = words.owners
        labels = marginals.argmax(axis=1)
        boundaries = np.flatnonzero(
            np.diff(doc_indices * len(label_names) + labels, prepend=-1, append=-1)
        )
        first_words = boundaries[:-1]
        last_words = boundaries[1:] - 1
        doc_starts = words.text_starts[doc_indices[first_words]]
        return {
            "doc_id": chunk["doc_id"].take(doc_indices[first_words]),
            "start": words.starts[first_words] - doc_starts,
            "end": words.ends[last_words] - doc_starts,
            "lang": label_names[labels[first_words]],
        }

    schema = "doc_id bigint, start bigint, end bigint, lang string"
    return map_chunks(select_id_and_text(documents), find_spans, schema)


def keep_identified(
    documents: DataFrame,
    tagger: LanguageTagger,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to documents whose top language scores at least ``min_score``, keeping all columns.

    If ``languages`` is given, the top language must be one of them. A tagger with no languages
    drops only null texts and texts without letters. Each row is evaluated on its own text,
    regardless of its id.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)
    allowed_languages = tagger.languages if languages is None else languages
    is_allowed = np.array(
        [False, *(language in allowed_languages for language in tagger.languages)]
    )

    def is_identified(texts: list[str]) -> np.ndarray:
        words, marginals = _tagged(texts, broadcast_tagger.value)
        if not broadcast_tagger.value.languages:
            return words.counts > 0
        shares = _compute_language_shares(words, marginals)
        return is_allowed[shares.argmax(axis=1)] & (shares.max(axis=1) >= min_score)

    return filter_by_text(documents, is_identified)


def _compute_language_shares(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Compute the expected share of word characters for each text and language."""
    weighted = marginals * (words.ends - words.starts)[:, None]
    char_counts = sum_rows_by_group(weighted, words.owners, len(words.counts))
    return char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)


def _tagged(texts: list[str], tagger: LanguageTagger) -> tuple[Words, np.ndarray]:
    """Return the words and their marginals, with a leading zero column for ``UNDETERMINED``."""
    words = Words.of(texts).with_letters()
    marginals = np.zeros((len(words.hashes), 1 + len(tagger.languages)), np.float32)
    if tagger.languages:
        marginals[:, 1:] = tagger.marginals(words)
    return words, marginals
