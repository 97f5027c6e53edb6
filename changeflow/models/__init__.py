"""Lightweight models trained on the order tables."""
