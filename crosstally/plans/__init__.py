"""Whole jobs: the reconciliation and the queries built on it."""
