"""Prepare text for language model training: filtering, deduplication, decontamination, formatting and packing.

Operators take and return DataFrames. Documents are rows with ``doc_id`` and ``text``. Reporting operators read only
those two columns and return one row per input row, including duplicates. Operators that filter or edit documents
preserve all input columns, whatever their names. Null text is treated as empty, and a null ``doc_id`` is treated as a
regular id. ``queries`` applies each operator to the tables in a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
