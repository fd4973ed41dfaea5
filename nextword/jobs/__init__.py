"""One entry point per named job. Each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder of Parquet tables named `<table>.parquet`. Jobs that save
outputs write them to a new folder under the session's `spark.checkpoint.dir` and
return their result read back from it.
"""
