"""Runs that compose operators: analysis, exports, loads and per-query jobs."""
