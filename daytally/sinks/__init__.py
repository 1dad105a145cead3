"""Idempotent writers for results and tables."""
