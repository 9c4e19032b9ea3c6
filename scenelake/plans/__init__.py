"""Named entry points. Each takes ``(spark, data_dir)`` and keyword settings, and returns a DataFrame.

A plan reads its input tables from ``data_dir``. Plans with side effects keep their ledger and object store in
``work_dir``. This defaults to a new directory in the shared scratch space, which makes the plan a dry run. Pass the
data directory as ``work_dir`` to update its ledger and object store in place.

Each module has a companion ``*_sql.py`` with reference DuckDB SQL queries for the default settings. The queries are
written for clarity rather than speed, and the tests compare the plans' results against them.
"""
