"""tablewright: data preparation and analysis jobs written as plain PySpark.

The library is a set of functions over DataFrames and Columns:

* ``functions``  - Column -> Column transforms (lenient casts, bands, codes, dates).
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, profiling,
  ordered scans, state timelines, normalization, insert-only merges).
* ``sources``    - readers and writers (CSV, JSON payloads, JDBC, workbooks).
* ``plans``      - the end-to-end jobs, one function per job, each taking a
  SparkSession and the folder holding the input tables.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
