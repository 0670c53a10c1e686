"""Readers for landed topics, saved offsets and order tables."""
