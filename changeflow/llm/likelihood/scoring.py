"""Train the masked language model on a full corpus and score documents with it.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each phase, every
partition trains a model replica on a fraction of its documents, and the replicas are averaged.
Early phases use small fractions, because replicas diverge unless they share a warm start.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from changeflow.llm.common.tasks import select_id_and_text, map_chunks, map_partitions
from changeflow.llm.common.training import Adam, Weights
from changeflow.llm.common.words import Words
from changeflow.llm.likelihood.network import MaskedLanguageModel
from changeflow.llm.likelihood.vocabulary import (
    TAIL_TOKEN,
    Vocabulary,
    build_vocabulary,
)
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize

# Maximum number of words to broadcast. Counts for the remaining words are looked up with a join.
VOCABULARY_WORDS = 262_144
# Cumulative fraction of documents processed by the end of each phase of an epoch.
PHASE_ENDS = (0.04, 0.2, 1.0)
LEARNING_RATE = 0.005

# Average each weight slice in two stages: within groups of partitions, then across groups. With a
# million partitions, no task holds more than a thousand slices of a few kilobytes each.
_WEIGHT_SLICES = 128
_AVERAGING_GROUP_SIZE = 1000
_SLICE_SCHEMA = "slice int, team int, tokens bigint, weights binary"


def fit_masked_model(
    documents: DataFrame, epochs: int = 1, vocabulary_words: int = VOCABULARY_WORDS
) -> MaskedLanguageModel:
    """Build a vocabulary from all documents, then train on each document once per epoch.

    The weights depend slightly on partitioning. If the corpus has no words, the model assigns every
    word probability 1. Counts beyond ``vocabulary_words`` are stored in a scratch table, so the
    model is valid only until the application or the enclosing ``short_lived`` block ends.
    """
    texts_df = select_id_and_text(documents)
    sc = documents.sparkSession.sparkContext
    vocabulary = build_vocabulary(texts_df, vocabulary_words)
    broadcast_vocab = sc.broadcast(vocabulary.head())
    weights = MaskedLanguageModel.initial_weights()
    for epoch in range(epochs):
        hash_fraction = pmod(xxhash64(lit(epoch), "doc_id"), lit(2**32)) / 2**32
        for start, end in pairwise((0.0, *PHASE_ENDS)):
            phase_df = texts_df.where(
                (hash_fraction >= start) & (hash_fraction < end)
            ).select("text")
            weights = _train_phase(phase_df, broadcast_vocab, weights)
    broadcast_vocab.unpersist()
    return MaskedLanguageModel(vocabulary, weights)


def score_likelihood(documents: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity``.

    ``log_likelihood`` is the sum of each word's natural log probability given its left and right
    context. Null texts and texts without words get a log-likelihood of 0 and a null perplexity.
    """
    vocabulary = model.vocabulary
    sc = documents.sparkSession.sparkContext
    broadcast_model = sc.broadcast(replace(model, vocabulary=vocabulary.head()))

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"].to_pylist())
        log_likelihoods = np.bincount(
            words.owners, broadcast_model.value.log_probabilities(words), len(chunk)
        )
        tail_positions = np.flatnonzero(
            broadcast_model.value.vocabulary.tokens(words) == TAIL_TOKEN
        )
        tail_hashes = words.hashes[tail_positions].view(np.int64)
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": words.counts,
            "log_likelihood": log_likelihoods,
            "tail": pa.ListArray.from_arrays(
                tail_positions.searchsorted(words.offsets), tail_hashes
            ),
        }

    schema = "doc_id bigint, n_tokens bigint, log_likelihood double, tail array<bigint>"
    scored_df = _rescore_tail_words(
        map_chunks(select_id_and_text(documents), score_chunk, schema), vocabulary
    )
    mean_log_prob = try_divide("log_likelihood", "n_tokens")
    return scored_df.withColumn("pseudo_perplexity", exp(-mean_log_prob))


def _rescore_tail_words(scored_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rescore each word in a row's ``tail`` using its own count instead of the mean tail count."""
    if vocabulary.tail is None:
        return scored_df.drop("tail")
    # Ids may be null or duplicated, so add a surrogate key and materialize to keep it stable.
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))
    tail_words_df = scored_df.select("row", explode("tail").alias("word"))
    counts_df = join_many_to_one(tail_words_df, vocabulary.tail, ["word"])
    correction = log(coalesce("count", lit(1)) / vocabulary.tail_mean)
    corrections_df = counts_df.groupBy("row").agg(F.sum(correction).alias("gain"))
    log_likelihood = col("log_likelihood") + coalesce("gain", lit(0.0))
    joined_df = scored_df.join(corrections_df.hint("merge"), "row", "left")
    return joined_df.select(
        "doc_id", "n_tokens", log_likelihood.alias("log_likelihood")
    )


def _train_phase(
    texts_df: DataFrame, broadcast_vocab: Broadcast, initial_weights: Weights
) -> Weights:
    def train_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        weights = {name: values.copy() for name, values in initial_weights.items()}
        model = MaskedLanguageModel(broadcast_vocab.value, weights)
        optimizer = Adam(weights)
        token_count = 0
        for chunk in chunks:
            words = Words.of(chunk["text"].to_pylist())
            model.learn(words, optimizer, LEARNING_RATE)
            token_count += len(words.hashes)
        if token_count:
            flat_weights = np.concatenate(
                [values.ravel() for values in weights.values()]
            )
            yield {
                "slice": range(_WEIGHT_SLICES),
                "team": [TaskContext.get().partitionId() // _AVERAGING_GROUP_SIZE]
                * _WEIGHT_SLICES,
                "tokens": [token_count] * _WEIGHT_SLICES,
                "weights": [
                    part.tobytes()
                    for part in np.array_split(flat_weights, _WEIGHT_SLICES)
                ],
            }

    replicas_df = map_partitions(texts_df, train_partition, _SLICE_SCHEMA)
    group_means_df = replicas_df.groupBy("slice", "team").applyInArrow(
        _average_replicas, _SLICE_SCHEMA
    )
    averaged = (
        group_means_df.groupBy("slice")
        .applyInArrow(_average_replicas, _SLICE_SCHEMA)
        .toArrow()
    )
    if not averaged.num_rows:
        return initial_weights
    flat_weights = np.frombuffer(
        b"".join(averaged.sort_by("slice")["weights"].to_pylist()), np.float32
    )
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in initial_weights.values()])
    )
    return {
        name: part.reshape(initial_weights[name].shape)
        for name, part in zip(initial_weights, parts)
    }


def _average_replicas(copies: pa.Table) -> pa.Table:
    """Average the replicas of one weight slice, weighted by their training token counts."""
    token_counts = copies["tokens"].to_numpy()
    values = np.frombuffer(b"".join(copies["weights"].to_pylist()), np.float32)
    mean = np.average(
        values.reshape(len(token_counts), -1), axis=0, weights=token_counts
    ).astype(np.float32)
    group_keys = {"slice": copies["slice"][:1], "team": copies["team"][:1]}
    return pa.table(
        {**group_keys, "tokens": [token_counts.sum()], "weights": [mean.tobytes()]}
    )
