"""Weakly supervised toxicity scoring. See ``training`` for the end-to-end pipeline."""
