"""Prepare a text corpus for training language models.

A *document* has a `doc_id` and a `text`; some operators also need `lang` and `source`. IDs may be
null or duplicated: operators return one row per input row unless documented otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
