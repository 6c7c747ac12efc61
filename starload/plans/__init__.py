"""Ready-to-run jobs over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

The data folder is read-only. Jobs that write tables use a new directory under
`spark.checkpoint.dir` and their own schema names, and return the data read back from there.
"""
