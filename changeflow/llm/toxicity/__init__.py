"""Toxicity scoring using a bidirectional recurrent network with attention pooling."""

from changeflow.llm.toxicity.scoring import fit_toxicity_model, score_toxicity

__all__ = ["fit_toxicity_model", "score_toxicity"]
