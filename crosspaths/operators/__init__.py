"""Skew-aware DataFrame operators that stay parallel when one station or phone dominates the log."""
