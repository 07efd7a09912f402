"""Validation and scoring of incoming film records."""
