"""tessera: analytics jobs for ratings, logs, posts, graphs and sensor signals on Spark.

The package is organised by layer:

* ``sources``   - readers for raw tables, text lines and declared schemas, and sinks.
* ``functions`` - column expressions (tokenizers, log parsing, unit conversion, lookups).
* ``operators`` - DataFrame -> DataFrame building blocks (aggregates, ordered and
  range operators, recommendations, graphs, signals, machine learning).
* ``plans``     - the end-to-end jobs, one function of ``(spark, data_dir)`` per job.
* ``streaming`` - Structured Streaming versions of the log and post jobs.
"""

__version__ = "0.1.0"
