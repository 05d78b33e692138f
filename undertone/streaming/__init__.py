"""Structured Streaming jobs that update tables as posts, files and mixtures arrive."""
