"""Batch jobs that read from and write to paths. Each returns its output and is safe to rerun."""
