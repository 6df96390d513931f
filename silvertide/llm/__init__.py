"""Operators that prepare text for training language models: cleaning,
deduplication, decontamination, tokenizing, formatting and sharding."""
