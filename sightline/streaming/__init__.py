"""Structured Streaming forms of the job: export ingest and closed-period runs."""
