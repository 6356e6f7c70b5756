"""End-to-end batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write tables also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

A job module's companion ``*_sql`` module contains reference queries in DuckDB SQL, written for
clarity rather than scale. The tests compare job output against these queries.
"""
