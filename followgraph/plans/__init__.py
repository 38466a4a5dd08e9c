"""Jobs.  Each job function takes ``(spark, tables_dir)`` — a folder holding the
platform's tables as ``<name>.parquet`` — and returns its result table."""
