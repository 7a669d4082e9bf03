"""Batch jobs: each reads its inputs from paths, runs operators and writes the result."""
