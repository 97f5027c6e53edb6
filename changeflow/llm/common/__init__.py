"""Shared corpus utilities: batch text processing, tokenization, sampling and row numbering."""
