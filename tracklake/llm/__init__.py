"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, operators treat null text as empty, process each text in full regardless of length,
return an empty result for empty input, and overwrite input columns named like their outputs.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
