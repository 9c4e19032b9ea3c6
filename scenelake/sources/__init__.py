"""Readers and writers: tables, feed pages, CSV files, downloads, the object store and the ledger."""
