"""riverbed: event-stream analytics as composable Spark DataFrame operators.

The package turns raw event feeds (orders, sensor readings, clicks, trades,
logins, shipments, message topics and landed files) into running aggregates,
time and count windows, watermark-aware late-data splits, changelogs,
sequence matches, interval and as-of joins, and enrichment.  Every operator is
a plain function from DataFrame to DataFrame, so it composes with
``DataFrame.transform`` and leaves planning, shuffles and state to Spark.

Subpackages:

* ``sources``    - reading feeds, landed files, topics and databases
* ``functions``  - column expressions (tokenising, hashing, CSV and JSON checks)
* ``operators``  - the reusable operators (scans, windows, joins, patterns, ...)
* ``streaming``  - Structured Streaming jobs with checkpointed state
* ``plans``      - the named jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
