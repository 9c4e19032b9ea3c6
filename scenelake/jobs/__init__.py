"""Batch jobs with side effects: they store files and commit to the ledger."""
