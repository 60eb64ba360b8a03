"""Relational building blocks: flattening, distinct counting, ranking, latest rows."""
