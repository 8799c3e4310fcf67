"""mailyard: mail-archive analytics on Apache Spark.

The library loads exported mail incrementally (batch or Structured Streaming),
turns raw RFC 5322 messages into message, address and host tables, labels
mail hosts by rule and by hand, and reports on recipients, senders,
uncategorised hosts and monthly volumes.

Layout:

* ``sources``   - table readers with fixed schemas, raw-mail scans, sinks.
* ``functions`` - column expressions: date reading, the address grammar,
                  header lookups, and the per-message MIME helper.
* ``operators`` - DataFrame -> DataFrame building blocks (dedupe, joins,
                  extraction, host registry updates, graph components,
                  sketches, similarity).
* ``plans``     - jobs of ``(spark, root)`` that read the tables under
                  ``root`` and return a result DataFrame.
* ``streaming`` - the same sync and counters over raw mail as it lands.
"""

__version__ = "0.1.0"
