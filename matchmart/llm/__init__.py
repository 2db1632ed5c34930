"""Text preprocessing for language-model training: filtering, deduplication, formatting and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package.
"""

from pyspark import cloudpickle

import matchmart

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(matchmart)
