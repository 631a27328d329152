"""Structured Streaming jobs: message log, distinct activity days and file ingestion."""

#: File sources skip files much older than the newest one seen; no late file is that old.
ANY_AGE = "36500d"
