"""Batch jobs that read a source, apply operators and write to a target. All are safe to rerun."""
