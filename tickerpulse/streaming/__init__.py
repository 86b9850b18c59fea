"""Structured Streaming versions of the jobs: bounded or continuous runs with checkpoints."""
