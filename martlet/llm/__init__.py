"""Operators that turn raw web text into training data for language models.

Documents have the columns ``doc_id``, ``text``, ``lang`` and ``source``; each operator reads only
the columns it needs. ``jobs`` applies the operators to the raw input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
