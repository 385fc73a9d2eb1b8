"""Jobs: functions of ``(spark, base_dir, **params)`` that read the purchase tables
under ``base_dir`` and return the lazy result of one report, check or pipeline.

``base_dir`` is a folder holding ``invoice_lines.parquet`` and, for the jobs that
need them, ``feed_files.parquet``, ``trade_parties.parquet`` and
``drug_catalog.parquet``.
"""
