"""Text corpus preparation for language-model training: filtering, deduplication, mixing and storage.

Operators read `doc_id` and `text` (mixing also reads `source`). Those that pass input columns through
overwrite any column with the same name as one of their outputs, and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
