"""clickrank: clickstream reports on Spark.

Loads raw JSON-lines behaviour events and landed event tables, counts the
view -> cart -> purchase funnel, ranks categories and per-area products,
and publishes the rankings as keyed wide-column cell tables.  Every step is
a DataFrame -> DataFrame function built from Spark's own operators.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Task-side helpers (file writers, store clients, per-task summaries) are sent to
# executors by value, so a job runs even where the executors' Python cannot import
# this package (nothing was installed or shipped with --py-files).
cloudpickle.register_pickle_by_value(sys.modules[__name__])
