"""Relational operators of the campaign jobs: filters, windows, joins, deduplication, ordering."""
