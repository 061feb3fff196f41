"""wxforge: a Spark-native weather ETL.

Raw station readings become validated daily and month-of-year tables. Every step is a
lazy DataFrame transformation that Catalyst plans and Spark distributes:

* ``wxforge.functions``  Column -> Column helpers (time parsing, wind bands, seasons).
* ``wxforge.operators``  DataFrame -> DataFrame building blocks (cleaning, exact medians,
  rollups, checks, diffs, ordered ids).
* ``wxforge.sources``    readers for the reading tables and for landed CSV / ZIP files.
* ``wxforge.sinks``      CSV export and the gated, versioned publishing store.
* ``wxforge.plans``      whole jobs, each a function of ``(spark, tables_dir)``.
* ``wxforge.streaming``  Structured Streaming versions of the incremental jobs.
* ``wxforge.models``     Spark ML jobs that learn from the clean readings.
"""

__version__ = "0.1.0"
