"""caskflow: Spark-native analytics for monthly retail and warehouse sales feeds.

The library turns messy supplier/item sales feeds (CSV files or their
records in a table) into a typed sales table, keeps that table fresh from
snapshots or newly arrived files, and answers business questions about it
exactly with DataFrame operators: totals, rankings, supplier shares,
growth, seasonality, lagged correlations and data-quality audits.  An
optional last step turns summaries into prompts and runs them, as a Spark
job, through a chat model that the caller supplies.

Layout:

* ``caskflow.schema``      -- raw and clean column names and types.
* ``caskflow.functions``   -- column expressions (casts, text, ratios, stats).
* ``caskflow.operators``   -- ``DataFrame -> DataFrame`` operators.
* ``caskflow.sources``     -- CSV scans and sinks, feed tables, bulk loads.
* ``caskflow.plans``       -- batch jobs and the prompt/report flow.
* ``caskflow.streaming``   -- incremental ingestion of new feed files.
* ``caskflow.jobs``        -- ready-to-run jobs over a folder of tables.
* ``python -m caskflow``   -- run any job from the command line.
"""

__version__ = "0.1.0"
