"""Word-level language identification with a conditional random field (CRF)."""

from changeflow.llm.language.identify import (
    UNDETERMINED,
    fit_language_tagger,
    identify_languages,
    keep_identified,
    language_spans,
)

__all__ = [
    "UNDETERMINED",
    "fit_language_tagger",
    "identify_languages",
    "keep_identified",
    "language_spans",
]
