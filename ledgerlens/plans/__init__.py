"""Analytics jobs, one module per business domain.

Each job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the
raw tables below ``data_dir`` and returns a lazy result; the DataFrame-level
operators it is built from are public too, so they can run on other inputs.
"""
