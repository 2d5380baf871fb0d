"""Layered (bronze, silver, gold) batch and streaming pipelines for vendor finance data.

The package is organised by role:

* ``sources``   - readers for CSV, JSON, Parquet, JDBC and stored tables, with schema checks.
* ``tables``    - the table writer, registration, snapshots, compaction, exports and the write audit.
* ``functions`` - column expressions (key normalisation, date parsing, fingerprints, backfills).
* ``operators`` - DataFrame-to-DataFrame building blocks (joins, aggregates, merges, quality rules).
* ``plans``     - the vendor jobs: bronze ingestion, silver cleaning and joins, gold summaries,
  reports, governance tags and the whole medallion run.
* ``streaming`` - Structured Streaming variants of the invoice, shipment and web-form loads.

Nothing runs at import time; paths, mappings, run ids and clocks are arguments.
"""

__version__ = "0.1.0"
