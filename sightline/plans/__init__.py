"""Whole jobs: single runs, many runs in one pass, export ingest and reports."""
