"""End-to-end jobs. Each public job takes ``(spark, folder)``, where ``folder`` holds the
input tables as ``<name>.parquet``, and returns its result as a DataFrame. Jobs that
produce tables write them below the shared folder (``spark.checkpoint.dir``)."""
