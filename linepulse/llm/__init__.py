"""Prepare a text corpus for training language models: filter, deduplicate, redact, tokenize, search and shard it.

Document operators follow the conventions described in ``documents``. Nothing else in the library imports this
package. Its task code is pickled by value with each job, so executors need its dependencies but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
