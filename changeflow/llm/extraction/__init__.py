"""Extract the main text of web pages using per-host wrapper induction."""

from changeflow.llm.extraction.wrappers import extract_main_text

__all__ = ["extract_main_text"]
