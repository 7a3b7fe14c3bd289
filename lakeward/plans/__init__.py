"""Ready-to-run jobs.  Each takes ``(spark, data_dir, **parameters)``, reads the tables it
needs from ``data_dir`` and returns a DataFrame; jobs with a sink also write it.

* ``reshape_jobs`` -- wide sensor rows to long rows, CSV export, attribute profiles.
* ``median_jobs`` -- running medians per feed, over everything, in event order; final medians.
* ``article_jobs`` -- the article store: load, tag and date queries, JSON export, counts.
* ``web_jobs`` -- page extraction, link graph, domain and robots filters, crawl reports.
* ``lookup_jobs`` -- user record lookups and request statistics.
* ``proxy_jobs`` -- request routing, traffic reports, quarantine of rejected requests.
* ``file_jobs`` -- copy-rule matching, planning, validation and the copy round.
* ``stream_jobs`` -- the streaming forms: long rows, lookups, routing, extraction, medians, sync.

The ``*_SQL`` constants beside some jobs state the same result in plain SQL over the
tables (DuckDB dialect); the test suite compares the two.
"""
