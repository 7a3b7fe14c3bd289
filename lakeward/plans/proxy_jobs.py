"""Jobs over the proxy's request log (``proxy_log``) and host map (``host_routes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.times import utc_date, utc_hour_start
from lakeward.operators import proxy as P
from lakeward.operators.distinct import distinct_estimate
from lakeward.operators.ranking import top_k_per_group
from lakeward.sources.tables import read_table
from lakeward.workspace import new_output_dir

LOG, ROUTES, NEXT_ROUTES = "proxy_log", "host_routes", "host_routes_next"

# one destination per origin, the last entry winning
PROXY_HOST_MAP_EFFECTIVE_SQL = f"""
SELECT orig_hostport, max(entry_no) AS entry_no, arg_max(dest_hostport, entry_no) AS dest_hostport,
       split_part(arg_max(dest_hostport, entry_no), ':', 1) AS dest_host,
       CASE WHEN regexp_full_match(substr(arg_max(dest_hostport, entry_no), strpos(arg_max(dest_hostport, entry_no), ':') + 1), '[+-]?[0-9]+')
                 AND strpos(arg_max(dest_hostport, entry_no), ':') > 0
            THEN TRY_CAST(substr(arg_max(dest_hostport, entry_no), strpos(arg_max(dest_hostport, entry_no), ':') + 1) AS INTEGER) END AS dest_port
FROM {ROUTES} GROUP BY orig_hostport
"""

_PARSED_SQL = f"""
SELECT *, CASE WHEN strlen(raw) > 81920 THEN 'oversize'
               WHEN raw IS NULL OR (strlen(raw) - strlen(replace(raw, chr(13) || chr(10), ''))) / 2 < 2
                    OR string_split(string_split(raw, chr(13) || chr(10))[1], ' ')[2] IS NULL
                    OR string_split(string_split(raw, chr(13) || chr(10))[2], ' ')[2] IS NULL THEN 'malformed'
               ELSE 'ok' END AS parse,
          string_split(string_split(raw, chr(13) || chr(10))[1], ' ')[2] AS url0,
          string_split(string_split(raw, chr(13) || chr(10))[2], ' ')[2] AS hostport0
FROM {LOG}
"""

_ROUTED_SQL = f"""
SELECT p.*, CASE WHEN parse = 'ok' THEN url0 END AS url, CASE WHEN parse = 'ok' THEN hostport0 END AS hostport,
       CASE WHEN parse <> 'ok' THEN parse WHEN m.orig_hostport IS NOT NULL THEN 'routed' ELSE 'unmapped' END AS status,
       m.dest_host, m.dest_port
FROM ({_PARSED_SQL}) p LEFT JOIN ({PROXY_HOST_MAP_EFFECTIVE_SQL}) m
  ON p.parse = 'ok' AND p.hostport0 = m.orig_hostport
"""

# every request with its routing outcome
PROXY_ROUTE_REQUESTS_SQL = f"SELECT request_id, url, hostport, dest_host, dest_port, status FROM ({_ROUTED_SQL})"

# requests per UTC hour and status
PROXY_STATUS_HOURLY_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', received_at)) AS hour_start, status, count(*) AS requests
FROM ({_ROUTED_SQL}) GROUP BY 1, 2
"""

# routed traffic per backend
PROXY_DESTINATION_LOAD_SQL = f"""
SELECT dest_host, dest_port, count(*) AS requests, sum(strlen(raw)) AS bytes,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM ({_ROUTED_SQL}) WHERE status = 'routed' GROUP BY 1, 2
"""

# host values the map does not cover
PROXY_UNMAPPED_HOSTS_SQL = f"""
SELECT hostport, count(*) AS requests, min(received_at) AS first_at, max(received_at) AS last_at
FROM ({_ROUTED_SQL}) WHERE status = 'unmapped' GROUP BY 1
"""

# the ten most requested targets per backend host
PROXY_TOP_PATHS_SQL = f"""
SELECT dest_host, rank, url, requests FROM (
  SELECT dest_host, url, requests,
         CAST(row_number() OVER (PARTITION BY dest_host ORDER BY requests DESC, url) AS INTEGER) AS rank
  FROM (SELECT dest_host, url, count(*) AS requests FROM ({_ROUTED_SQL}) WHERE status = 'routed' GROUP BY 1, 2))
WHERE rank <= 10
"""

# oversized and malformed requests
PROXY_REJECTED_REQUESTS_SQL = f"""
SELECT request_id, received_at, client_addr, status, strlen(raw) AS raw_bytes,
       CASE WHEN raw IS NULL THEN NULL WHEN strpos(raw, chr(13) || chr(10)) > 0
            THEN substr(raw, 1, strpos(raw, chr(13) || chr(10)) - 1) ELSE raw END AS first_line
FROM ({_ROUTED_SQL}) WHERE status IN ('oversize', 'malformed')
"""

# requests with another outcome under the newest version of the next host map
PROXY_ROUTE_CHANGES_SQL = f"""
SELECT request_id, o.hostport, o.status AS old_status, o.dest_host AS old_dest_host, o.dest_port AS old_dest_port,
       n.status AS new_status, n.dest_host AS new_dest_host, n.dest_port AS new_dest_port
FROM ({PROXY_ROUTE_REQUESTS_SQL}) o JOIN ({PROXY_ROUTE_REQUESTS_SQL.replace(
    f"FROM {ROUTES} ", f"FROM (SELECT * FROM {NEXT_ROUTES} WHERE version = (SELECT max(version) FROM {NEXT_ROUTES})) ")}) n
USING (request_id)
WHERE o.status IS DISTINCT FROM n.status OR o.dest_host IS DISTINCT FROM n.dest_host
      OR o.dest_port IS DISTINCT FROM n.dest_port
"""


def host_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host map resolved to one destination per origin."""
    return P.effective_host_map(read_table(spark, data_dir, ROUTES))


def routed_log(spark: SparkSession, data_dir: str, columns=("request_id", "received_at", "client_addr", "raw")) -> DataFrame:
    """The log projected to ``columns`` with every request's routing outcome added."""
    log = read_table(spark, data_dir, LOG, list(columns))
    return P.route_requests(log, host_map(spark, data_dir))


def proxy_host_map_effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host map resolved to one destination per exact origin text."""
    return host_map(spark, data_dir)


def proxy_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing outcome of every logged request."""
    return routed_log(spark, data_dir, ["request_id", "raw"]).select(
        "request_id", "url", "hostport", "dest_host", "dest_port", "status"
    )


def proxy_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC clock hour and routing outcome."""
    rows = routed_log(spark, data_dir, ["received_at", "raw"])
    return rows.groupBy(utc_hour_start(F.col("received_at")).alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )


def proxy_destination_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and time span per backend host and port."""
    rows = routed_log(spark, data_dir, ["received_at", "raw"]).where(F.col("status") == "routed")
    return rows.groupBy("dest_host", "dest_port").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.octet_length("raw")).cast("bigint").alias("bytes"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def proxy_unmapped_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host values the map does not cover, with request counts and time span."""
    rows = routed_log(spark, data_dir, ["received_at", "raw"]).where(F.col("status") == "unmapped")
    return rows.groupBy("hostport").agg(
        F.count(F.lit(1)).alias("requests"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )


def proxy_top_paths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested targets per backend host (ties by target text)."""
    rows = routed_log(spark, data_dir, ["raw"]).where(F.col("status") == "routed")
    counts = rows.groupBy("dest_host", "url").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k_per_group(counts, ["dest_host"], [F.col("requests").desc(), F.col("url").asc()], k,
                             spread_key="url")
    return ranked.select("dest_host", "rank", "url", "requests")


def proxy_clients_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed requests and estimated distinct clients per backend host and UTC day."""
    rows = routed_log(spark, data_dir, ["received_at", "client_addr", "raw"]).where(F.col("status") == "routed")
    rows = rows.withColumn("day", utc_date(F.col("received_at")))
    return distinct_estimate(rows, ["dest_host", "day"], "client_addr", "approx_clients",
                             extra_aggs=[F.count(F.lit(1)).alias("requests")])


def proxy_rejected_requests(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Oversized and malformed requests, written to a quarantine table apart from routed output."""
    rows = routed_log(spark, data_dir).where(F.col("status").isin("oversize", "malformed"))
    out = rows.select(
        "request_id",
        "received_at",
        "client_addr",
        "status",
        F.octet_length("raw").cast("bigint").alias("raw_bytes"),
        P.first_line(F.col("raw")).alias("first_line"),
    )
    out.write.mode("errorifexists").parquet(quarantine or new_output_dir(spark, "proxy_quarantine"))
    return out


def proxy_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests that the next host map would route otherwise, to review before it is deployed."""
    next_map = P.effective_host_map(P.latest_version(read_table(spark, data_dir, NEXT_ROUTES)))
    log = read_table(spark, data_dir, LOG, ["request_id", "raw"])
    return P.route_changes(log, host_map(spark, data_dir), next_map).drop("raw")
