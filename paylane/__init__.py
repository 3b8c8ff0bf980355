"""paylane: payment validation, routing, storage and latency analytics on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in column expressions, so batch jobs and Structured Streaming
micro-batches share the same logic and Catalyst plans all of it.

Subpackages:

* ``functions``  column expressions shared by the operators (rounding, JSON,
  timestamp parsing).
* ``sources``    readers, writers and generators: tables, the raw JSON feed,
  topic messages, timing layouts, CSV/JSON exports.
* ``operators``  routing, validation, stores, statistics, box plots and log
  processing.
* ``plans``      end-to-end batch plans and the named jobs that read a folder
  of tables.
* ``streaming``  Structured Streaming versions of the ingest, routing and
  store plans.
"""

__version__ = "0.1.0"
