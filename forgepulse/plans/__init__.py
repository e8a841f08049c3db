"""Domain jobs. Each module holds pure functions from DataFrames to a
DataFrame, plus ``*_job(spark, tables_dir, ...)`` entry points that read the
raw tables and compose them."""
