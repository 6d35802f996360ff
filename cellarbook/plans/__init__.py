"""Named queries: each takes a SparkSession and a data directory or open `Shop`, and returns one DataFrame.

Queries connect sources to operators using the default settings. Those that run a job write its output
to the shared scratch directory and return the stored result. Each module has a companion
`<module>_sql.py` with an independent DuckDB SQL implementation that the tests use as a reference.
"""
