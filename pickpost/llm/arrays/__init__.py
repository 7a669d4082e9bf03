"""Executor-side numpy helpers that process one size-limited batch of rows at a time."""
