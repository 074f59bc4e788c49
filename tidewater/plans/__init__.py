"""Ready-made jobs. Each takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``, and returns the job's result as a DataFrame."""
