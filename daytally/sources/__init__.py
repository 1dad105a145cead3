"""Readers for bucket files and snapshot tables."""
