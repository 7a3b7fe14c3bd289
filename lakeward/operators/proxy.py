"""Routing of logged raw HTTP requests to backends through a host map.

A request is CRLF-separated text.  Its target is the second space-separated token of
line 1 and its ``host:port`` the second token of line 2, whatever that header is called.
The host map sends an exact ``host:port`` text to ``dest_host:dest_port``; a later entry
for the same origin overrides an earlier one.  Routing never fails on a row: every
request gets a ``status`` of ``oversize``, ``malformed``, ``unmapped`` or ``routed``,
tested in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# a request above this many UTF-8 bytes is not routed
MAX_REQUEST_BYTES = 81_920
CRLF = "\r\n"


def split_hostport(text: Column):
    """``(host, port)``: host before the first colon (all of it without one); port the
    integer after it, null when absent or not an integer."""
    pos = F.instr(text, ":")
    host = F.when(pos > 0, F.substring_index(text, ":", 1)).otherwise(text)
    rest = F.when(pos > 0, text.substr(pos + 1, F.lit(1 << 30)))
    port = F.when(rest.rlike(r"^[+-]?[0-9]+$"), rest.try_cast("int"))
    return host, port


def effective_host_map(routes: DataFrame, origin="orig_hostport", dest="dest_hostport", order="entry_no") -> DataFrame:
    """One row per exact origin text: the entry with the largest ``order`` wins."""
    best = routes.groupBy(origin).agg(F.max(F.struct(F.col(order), F.col(dest))).alias("_e"))
    host, port = split_hostport(F.col("_e").getField(dest))
    return best.select(
        F.col(origin).alias("orig_hostport"),
        F.col("_e").getField(order).alias("entry_no"),
        F.col("_e").getField(dest).alias("dest_hostport"),
        host.alias("dest_host"),
        port.alias("dest_port"),
    )


def _second_token(line: Column) -> Column:
    return F.get(F.split(line, " ", -1), 1)


def parse_requests(log: DataFrame, raw: str = "raw", max_bytes: int = MAX_REQUEST_BYTES) -> DataFrame:
    """Adds ``url``, ``hostport`` and ``_parse`` (``oversize``, ``malformed`` or ``ok``)."""
    text = F.col(raw)
    crlfs = (F.length(text) - F.length(F.replace(text, F.lit(CRLF), F.lit("")))) / 2
    lines = F.split(text, CRLF, 3)
    url = _second_token(F.get(lines, 0))
    hostport = _second_token(F.get(lines, 1))
    state = (
        F.when(F.octet_length(text) > max_bytes, F.lit("oversize"))
        .when(text.isNull() | (crlfs < 2) | url.isNull() | hostport.isNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    return (
        log.withColumn("_parse", state)
        .withColumn("url", F.when(F.col("_parse") == "ok", url))
        .withColumn("hostport", F.when(F.col("_parse") == "ok", hostport))
    )


def route_requests(log: DataFrame, host_map: DataFrame, raw: str = "raw",
                   max_bytes: int = MAX_REQUEST_BYTES) -> DataFrame:
    """Every log row plus ``url, hostport, dest_host, dest_port, status``.

    ``host_map`` is the output of :func:`effective_host_map`.  Spark broadcasts it
    while its size allows, and splits the partitions of busy hosts beyond that.
    """
    parsed = parse_requests(log, raw, max_bytes)
    m = host_map.select(F.col("orig_hostport").alias("_orig"), F.col("dest_host").alias("_dh"),
                        F.col("dest_port").alias("_dp"))
    joined = parsed.join(m, parsed["hostport"] == m["_orig"], "left")
    routed = F.col("_orig").isNotNull()
    status = F.when(F.col("_parse") != "ok", F.col("_parse")).when(routed, F.lit("routed")).otherwise(F.lit("unmapped"))
    return joined.select(
        *[F.col(c) for c in log.columns],
        "url",
        "hostport",
        F.when(routed, F.col("_dh")).alias("dest_host"),
        F.when(routed, F.col("_dp")).alias("dest_port"),
        status.alias("status"),
    )


def latest_version(routes: DataFrame, version: str = "version") -> DataFrame:
    """The entries of a host map's newest version."""
    return routes.join(routes.agg(F.max(version).alias(version)), version)


def route_changes(log: DataFrame, host_map: DataFrame, next_map: DataFrame, raw: str = "raw",
                  max_bytes: int = MAX_REQUEST_BYTES) -> DataFrame:
    """The rows of ``log`` whose outcome differs between two maps, with ``hostport`` and the
    status, host and port under each (``old_*``, ``new_*``).

    The maps (outputs of :func:`effective_host_map`) are compared with each other first, so the
    log meets only the origins that changed.
    """
    def outcomes(routes, name):
        return routes.select("orig_hostport", F.lit("routed").alias(f"{name}_status"),
                             F.col("dest_host").alias(f"{name}_dest_host"), F.col("dest_port").alias(f"{name}_dest_port"))

    both = outcomes(host_map, "old").join(outcomes(next_map, "new"), "orig_hostport", "full").fillna(
        "unmapped", ["old_status", "new_status"])
    old, new = (F.struct(*[F.col(f"{name}_{c}").alias(c) for c in ("status", "dest_host", "dest_port")]) for name in ("old", "new"))
    changed = both.where(~old.eqNullSafe(new))
    parsed = parse_requests(log, raw, max_bytes)
    return parsed.join(changed, parsed["hostport"] == changed["orig_hostport"]).select(
        *[parsed[c] for c in log.columns], "hostport", *changed.columns[1:])


def first_line(raw: Column) -> Column:
    """Text up to the first CRLF (all of it without one)."""
    return F.substring_index(raw, CRLF, 1)
