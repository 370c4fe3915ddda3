"""tidepool: event-stream analytics as plain Spark DataFrame functions.

The package turns raw feeds (socket text lines, Kafka records, JSON
documents, an order feed) into validated rows, running and windowed
aggregates, and files.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own relational operators, so the same code
runs on a laptop and on a cluster and most of it also runs inside a
Structured Streaming micro-batch.

Layout:

* ``sources``   -- readers for the landed tables, Kafka dumps and text.
* ``functions`` -- column expressions: line parsers, JSON typing, tokens,
  record schemas.
* ``operators`` -- order-dependent scans (running totals, arrival index,
  watermarks), windows, sessions, de-duplication, ranking, sketches.
* ``sinks``     -- text, rolling-text and Parquet writers.
* ``streaming`` -- micro-batch runners that carry state across batches.
* ``plans``     -- the jobs: one function per named query, taking
  ``(spark, base_dir)``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run in Python workers (the arrival-order
# fold, frequent-item summaries, user-function hooks) are pickled with their
# code rather than by module reference, so executors need no installed copy
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
