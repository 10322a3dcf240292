"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that also write reports or fitted state take an ``output_dir``. A ``*_SQL`` constant
next to a query holds the equivalent DuckDB SQL, which reads views named after the tables.
"""
