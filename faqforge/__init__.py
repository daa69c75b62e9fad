"""Collect, clean and rewrite FAQ content at scale on Apache Spark.

The package turns logged fetches of paginated JSON list endpoints and HTML
detail pages into one normalized, deduplicated FAQ table (dataset A), turns A
and logged chat-model replies into restyled rows (dataset B), and publishes both
as table snapshots and CSV exports with run counters and review queries.

Every step is a plain ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; the heavy lifting stays in Spark SQL expressions.
"""

import sys

from pyspark import cloudpickle

# Python functions shipped to executors (pandas UDFs, mapInPandas callables)
# are pickled by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FALLBACK_ANSWER = "원문 답변이 없어 안전하게 변환하지 않았어요."
