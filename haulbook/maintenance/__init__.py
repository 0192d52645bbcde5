"""Incremental maintenance of stored tables, recomputing and rewriting only what changed."""
