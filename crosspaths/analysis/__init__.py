"""Presence log analyses, implemented as DataFrame transformations."""
