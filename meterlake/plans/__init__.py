"""Batch jobs. Each reads named tables of a `Lake`, writes others, and is safe to rerun."""
