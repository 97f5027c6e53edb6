"""Score documents by their pseudo-likelihood under a masked language model."""

from changeflow.llm.likelihood.scoring import fit_masked_model, score_likelihood

__all__ = ["fit_masked_model", "score_likelihood"]
