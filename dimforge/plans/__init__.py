"""Warehouse builds: each ``*_job(spark, source_dir, ...)`` reads its inputs from a folder of
Parquet tables, runs one build and returns the result (for sinks, the stored table read back)."""
