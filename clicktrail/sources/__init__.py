"""Readers and writers for the event export, reviews and side tables."""
