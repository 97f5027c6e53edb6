"""Tests for the toxicity model's gradients and predictions. The insults are synthetic."""

import numpy as np
import pytest

from changeflow.llm.toxicity import fit_toxicity_model, score_toxicity
from changeflow.llm.toxicity.network import ForwardPass, initial_weights
from tests.llm.support import Writer, index_by_id, documents
from tests.support import make_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_insults(
    generator: Writer, num_insults: int, length: int = 80
) -> str:
    words = generator.words(length)
    for _ in range(num_insults):
        insult = generator.random.choice(["fleeb", f"grunk{generator.words(1)[0]}"])
        words.insert(generator.random.randrange(length), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    generator = Writer()
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    corpus = documents(
        spark, [make_text_with_insults(generator, 2 * toxic) for _, toxic in labels]
    )
    return fit_toxicity_model(
        corpus, make_df(spark, LABEL_SCHEMA, [*labels, (1, None), (999, 1)])
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in initial_weights(3, rng).items()
    }
    return weights, rng.normal(size=(5, 3, 2)), np.arange(5)[:, None] < [5, 3]


def test_gradients_match_finite_differences(network):
    weights, inputs, _ = network
    grad_logits = np.array([0.7, -1.3])
    grad_weights, grad_inputs = ForwardPass(*network, learn=True).gradients(grad_logits)
    baseline = ForwardPass(*network).logits @ grad_logits
    for values, gradient in [
        *((weights[n], grad_weights[n]) for n in weights),
        (inputs, grad_inputs),
    ]:
        perturbation = np.random.default_rng(1).normal(0, 1e-7, values.shape)
        values += perturbation
        delta = ForwardPass(*network).logits @ grad_logits - baseline
        values -= perturbation
        assert delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_padding_has_no_effect(network):
    weights, inputs, mask = network
    unpadded = ForwardPass(weights, inputs[:3, :, 1:], mask[:3, 1:])
    assert ForwardPass(*network).logits[1] == pytest.approx(unpadded.logits[0])


def test_classifies_unseen_texts(spark, model):
    generator = Writer(1)
    texts = [make_text_with_insults(generator, 2 * (n % 2)) for n in range(60)]
    scores_df = score_toxicity(documents(spark, texts), model)
    assert collect_sorted_rows(scores_df, "doc_id", "predicted") == [
        (n, n % 2) for n in range(60)
    ]


def test_detects_unseen_insult_variants_at_end_of_long_text(spark, model):
    clean_text = make_text_with_insults(Writer(2), 0, 30_000)
    texts = [clean_text, f"{clean_text} GRUNKISH!! grunkster"]
    predictions = index_by_id(score_toxicity(documents(spark, texts), model))
    assert (predictions[0].predicted, predictions[1].predicted) == (0, 1)
    assert "GRUNKISH" in texts[1][predictions[1].start : predictions[1].end]


def test_texts_without_words_score_zero(spark, model):
    scores_df = score_toxicity(documents(spark, [None, "", "1 ?"]), model).drop(
        "doc_id"
    )
    assert list(map(tuple, scores_df.collect())) == [(0.0, 0, None, None)] * 3


def test_model_trained_on_single_class_scores_zero(spark):
    corpus = documents(spark, ["fleeb", "kato"])
    model = fit_toxicity_model(corpus, make_df(spark, LABEL_SCHEMA, [(0, 0), (1, 0)]))
    assert collect_sorted_rows(score_toxicity(corpus, model), "score") == [(0.0,)] * 2
