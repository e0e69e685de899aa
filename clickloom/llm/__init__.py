"""Operators that turn a raw text corpus into training data: filtering, deduplication, search and packing.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, each operator:

- returns one row per input row, including duplicates and rows with a null ID, and no rows for empty input;
- treats null text as empty and never truncates long text;
- ignores all other columns, regardless of name. If it has a ``keep`` parameter, the listed columns are passed
  through unchanged, unless a result column of the same name replaces them.

Offsets are zero-based UTF-8 byte offsets, and spans are half-open: ``[start, end)``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
