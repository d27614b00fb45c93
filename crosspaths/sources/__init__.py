"""Readers, writers and storage locations for intermediate and persistent tables."""
