"""Column expressions shared by the jobs.  Every function takes and returns
``pyspark.sql.Column`` objects built from native Spark expressions, so they
run inside whole-stage code generation on the executors."""
