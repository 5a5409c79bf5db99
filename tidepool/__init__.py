"""tidepool: keyed, windowed and stateful analytics over tables and event streams on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the scan and plans
partial aggregation.  Python runs inside tasks only where pixels or custom
stream state need it (Arrow-batched ``mapInPandas`` / ``applyInPandasWithState``).

Layout:

* ``sources``   - table, text, JSON, JDBC, Kafka, socket, search-index and image I/O
* ``functions`` - column expressions shared by many jobs (tokenizer, exact sums, dedupe)
* ``operators`` - reusable keyed, ordered, windowed and image operators
* ``plans``     - the jobs themselves, one module per domain, each taking ``(spark, data_dir)``
* ``streaming`` - Structured Streaming forms: replayable sources, stateful processors, restartable sinks
* ``llm``       - jobs that make language-model training data from a corpus (an optional part)
"""

__version__ = "0.1.0"
