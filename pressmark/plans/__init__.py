"""Built-in jobs. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

Most jobs have an accompanying ``.sql`` file with a DuckDB reference query, written for clarity
rather than scale. The tests compare the two results.
"""
