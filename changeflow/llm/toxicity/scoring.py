"""Train a toxicity model from a table of labels and score whole documents with it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from changeflow.llm.common.ordering import hash_to_fraction
from changeflow.llm.common.tasks import select_id_and_text, map_chunks
from changeflow.llm.common.training import SampleLimits, sample_texts
from changeflow.llm.common.words import Words
from changeflow.llm.toxicity.model import ToxicityModel, find_highest_scoring_windows
from changeflow.runtime.scratch import materialize, short_lived, materialize_with_stats

THRESHOLD = 0.7
TRAINING_SAMPLE_LIMITS = SampleLimits(texts_per_label=3000, total_bytes=16_000_000)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = TRAINING_SAMPLE_LIMITS,
) -> ToxicityModel | None:
    """Train on a bounded sample of the documents for which ``labels.toxic`` is 0 or 1.

    Other labels, including null, are ignored. Returns ``None`` unless both classes are present.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = dict(valid_labels.groupBy("toxic").count().collect())
    # Downsample the labels first, so that texts are fetched for only a bounded number of ids.
    class_size = when(col("toxic") == 1, counts.get(1, 0)).otherwise(counts.get(0, 0))
    hash_fraction = hash_to_fraction(xxhash64("doc_id"))
    with short_lived():
        sampled_labels = materialize_with_stats(
            valid_labels.where(
                hash_fraction * class_size < 1.25 * limits.texts_per_label
            ).distinct()
        )
        labelled = materialize(
            select_id_and_text(documents).join(sampled_labels.for_join(), "doc_id")
        )
        return ToxicityModel.fit(*sample_texts(labelled, "toxic", limits))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``start`` and ``end`` for each document.

    The score, from 0 to 1, is that of the text's most toxic window; ``start`` and ``end`` are that
    window's offsets in code points. ``predicted`` is 1 at or above ``threshold``. A text that is
    null or has no letters scores 0 and has null offsets, as does every text if there is no model.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        scores = np.zeros(len(chunk))
        span = np.ma.masked_all((2, len(chunk)), np.int64)
        if broadcast_model.value is not None:
            words = Words.of(chunk["text"].to_pylist()).with_letters()
            windows, probs = broadcast_model.value.score_windows(words)
            top_windows = find_highest_scoring_windows(windows, probs, len(chunk))[
                words.counts > 0
            ]
            text_ids, first_words, lengths = windows.take(top_windows)
            scores[text_ids] = probs[top_windows]
            bounds = np.stack(
                [words.starts[first_words], words.ends[first_words + lengths - 1]]
            )
            span[:, text_ids] = bounds - words.text_starts[text_ids]
        return {
            "doc_id": chunk["doc_id"],
            "score": scores,
            "start": span[0],
            "end": span[1],
        }

    schema = "doc_id bigint, score double, start bigint, end bigint"
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = map_chunks(select_id_and_text(documents), score_chunk, schema)
    return scored.select("doc_id", "score", predicted, "start", "end")
