"""Detect and redact PII using fixed patterns and a trained character-level tagger."""
