"""Structured Streaming jobs that keep ledger tables up to date."""
