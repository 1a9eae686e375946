"""docshape: move relational order data into document collections and size them, on Spark.

Sub-packages:

* ``sources``   typed scans of the relational extracts, the case files and the event feed; sinks.
* ``functions`` column expressions: encoded (BSON) sizes, names, readable byte sizes, JSON helpers.
* ``operators`` DataFrame -> DataFrame building blocks: embedding, lookups, joins, checks, sizing,
  index catalog work and event-feed operators.
* ``plans``     whole jobs over a folder of tables, each a function of ``(spark, root)``.
* ``streaming`` Structured Streaming forms of the event-feed and status-trail jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
