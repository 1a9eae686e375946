"""Whole jobs over a folder of source tables.  Each public job is a function of ``(spark, root)``
(plus keyword parameters) returning a DataFrame; jobs that write take or create an output folder."""
