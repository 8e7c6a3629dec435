"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
the session's shared checkpoint directory. The ``*_sql`` modules provide reference
implementations in plain DuckDB SQL, which the tests compare the jobs against.
"""
