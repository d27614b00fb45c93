"""Built-in queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Most have a matching ``<NAME>_SQL`` constant with a brute-force reference implementation in
DuckDB SQL, which is not intended to scale. The tests compare the two results.
"""
