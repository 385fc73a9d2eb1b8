"""Purchase-ledger analytics for wholesale medicine invoice lines, built on Spark.

The package is organised as:

* ``sources``   – readers for the purchase tables, CSV ingest and JSON export.
* ``functions`` – reusable column expressions (matching, parsing, money sums).
* ``operators`` – DataFrame-to-DataFrame reports and checks over cleaned lines.
* ``plans``     – jobs of ``(spark, base_dir, **params)`` that read the tables and
                  run one operator; these are what a scheduler or notebook calls.
* ``streaming`` – Structured Streaming jobs over arriving invoice lines.
"""

__version__ = "0.1.0"
