"""ledgerlake: Spark-native ingest, curation and event-time metrics for a
condominium-management data lake.

Layout:

* ``sources``   -- readers for the raw zone (batch and streaming), the fee CSV
  folder, the ticket API and JDBC databases.
* ``functions`` -- column expressions (event time, text normalisation, JSON
  and CSV decoding) that stay inside the JVM.
* ``operators`` -- reusable DataFrame-to-DataFrame building blocks: latest
  version per key, snapshot histories, skew-aware joins, ranked top-k,
  ordered scans, sketches and graph components.
* ``streaming`` -- Structured Streaming sinks and runners (checkpointed,
  append-only, run-until-caught-up).
* ``plans``     -- the user-facing queries and jobs, each a function of
  ``(spark, lake_dir)`` returning a DataFrame.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors (pandas UDFs, mapInPandas scans) are shipped
# by value, so executors need not have this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config", "schemas"]
