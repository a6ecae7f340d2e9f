"""The data jobs, one module per domain.

Every job is a function ``job(spark, folder, **parameters) -> DataFrame`` that
reads its tables from ``folder`` (``<folder>/<table>.parquet``).
"""
