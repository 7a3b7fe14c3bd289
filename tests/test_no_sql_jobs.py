"""Jobs without a SQL statement, checked against brute force over their own inputs."""

import gzip

import pyarrow.parquet as pq

from lakeward.plans import lookup_jobs, proxy_jobs
from tests.helpers import duck


def test_requested_users_estimate(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001, ["user_gets"], """
        SELECT CAST(timezone('UTC', requested_at) AS DATE), count(*), count(DISTINCT userId)
        FROM user_gets GROUP BY 1""")}
    got = lookup_jobs.requested_users_distinct_approx(spark, sf001).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        requests, users = exact[r.day]
        assert r.requests == requests
        assert abs(r.approx_users - users) <= 0.05 * users


def test_proxy_clients_estimate(spark, sf001):
    routed = proxy_jobs.routed_log(spark, sf001).where("status = 'routed'").collect()
    exact = {}
    for r in routed:
        key = (r.dest_host, r.received_at.date())
        exact.setdefault(key, []).append(r.client_addr)
    got = proxy_jobs.proxy_clients_distinct_approx(spark, sf001).collect()
    assert {(r.dest_host, r.day) for r in got} == set(exact)
    for r in got:
        clients = exact[(r.dest_host, r.day)]
        assert r.requests == len(clients)
        assert abs(r.approx_clients - len(set(clients))) <= 0.05 * len(set(clients))


def test_distinct_estimate_by_group(spark):
    from pyspark.sql import functions as F

    from lakeward.operators.distinct import distinct_estimate

    rows = [("small", str(i % 3)) for i in range(30)] + [("big", str(i)) for i in range(5000)] + [("none", None), (None, "a"), (None, "b")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: (r.n, r.rows) for r in distinct_estimate(df, ["g"], "v", "n", extra_aggs=[F.count(F.lit(1)).alias("rows")]).collect()}
    assert got["small"] == (3, 30) and got["none"] == (0, 1) and got[None] == (2, 2)
    assert got["big"][1] == 5000 and abs(got["big"][0] - 5000) <= 0.05 * 5000
