"""Shared utilities for the text operators: Arrow task execution and executor-side array helpers."""
