"""Predefined queries over a data folder, each a function of `(spark, data_dir)`.

A data folder holds the input tables as `NAME.parquet`. A query that runs a job allocates a new
folder under `spark.checkpoint.dir` and returns the job's output. Streaming jobs run until they
have processed all available input in the data folder.
"""
