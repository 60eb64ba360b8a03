"""Structured Streaming jobs: continuous drop ingestion, running adoption, live answers.

Every stream keeps its progress in a checkpoint folder, and every sink
writes micro-batch ``N`` as partition ``batch_id=N`` with a dynamic
overwrite, so a batch replayed after a restart replaces its own output
instead of adding to it: each input row is reflected exactly once.
"""
