"""Preparing text for model training: filters, deduplication, tokens, labels and page text."""
