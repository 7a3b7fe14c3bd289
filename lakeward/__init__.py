"""lakeward: Spark-native data jobs for wide-table reshaping, exact running medians,
news-page extraction and crawling, article queries, keyed lookups, proxy request
routing and bulk file copying.

Every job is a plain function over DataFrames.  Query functions in
:mod:`lakeward.plans` take ``(spark, data_dir)`` and read ``{data_dir}/{table}.parquet``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
