"""Models trained on the event log, each with support for evaluation on held-out data."""
