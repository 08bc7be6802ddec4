"""Text corpus preprocessing for language model training.

Pages are archived (``warc``) and their main content is extracted (``extraction``). Documents are
filtered (``secrets``, ``quality``, ``decontamination``), deduplicated (``line_dedup``,
``simhash``, ``fingerprints``), tokenized (``bpe``) and sharded (``sharding``).

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
