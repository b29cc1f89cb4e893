"""Ready-to-run jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Jobs that write also take ``output_dir``. Without it they write to scratch space, which lasts as long as
the Spark application. Each ``*_sql`` module holds DuckDB reference queries for the matching job module, as an
independent specification that the tests compare the jobs against.
"""
