"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and archiving.

These modules and the helpers they reference are pickled by value and shipped with each task, so the
package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

from barcast import runtime
from barcast.sinks import parquet

for module in (sys.modules[__name__], runtime, parquet):
    cloudpickle.register_pickle_by_value(module)
