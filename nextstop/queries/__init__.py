"""Built-in jobs. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Jobs write staged tables and other output to a new folder under `spark.checkpoint.dir`. To keep that
output, call the functions in `nextstop.plans` or `nextstop.streaming` with your own paths.
"""
