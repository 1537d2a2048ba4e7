"""Pipelines and the queries built on them."""
