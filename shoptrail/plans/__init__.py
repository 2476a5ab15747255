"""Named jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Each module has a matching `<module>_sql.py` with reference queries in plain DuckDB SQL, without
any optimizations for scale. The tests compare each job's output with its reference query.
"""
