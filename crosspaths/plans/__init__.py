"""Multi-step batch jobs that read and write storage and are safe to rerun."""
