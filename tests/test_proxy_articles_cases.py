"""Small invented requests and articles covering the routing and tag rules."""

import datetime as dt

from lakeward.operators import articles as A
from lakeward.operators import proxy as P

CRLF = "\r\n"


def test_routing_cases(spark):
    routes = spark.createDataFrame(
        [(1, "h0:80", "b0:8080"), (2, "h1:80", "b1:8080"), (3, "h1:80", "b9:9090"), (4, "h2:80", "b2"),
         (5, "h3:80", "b3:abc")],
        "entry_no int, orig_hostport string, dest_hostport string",
    )
    # invented raw requests
    big = "GET /x HTTP/1.1" + CRLF + "Host: h0:80" + CRLF + CRLF + "x" * 81_920
    log = spark.createDataFrame(
        [
            (1, "GET /a HTTP/1.1" + CRLF + "Host: h0:80" + CRLF + CRLF),
            (2, "GET /b HTTP/1.1" + CRLF + "Host: h0" + CRLF + CRLF),
            (3, "GET /c HTTP/1.1" + CRLF + "Accept: */*" + CRLF + "Host: h0:80" + CRLF + CRLF),
            (4, "GET /d HTTP/1.1" + CRLF + "Host:h0:80" + CRLF + CRLF),
            (5, "GET /e HTTP/1.1" + CRLF + "Host: h0:80"),
            (6, big),
            (7, None),
            (8, "garbage"),
            (9, "GET /f?q=1 HTTP/1.1" + CRLF + "Host: h1:80" + CRLF + CRLF),
            (10, "GET /g HTTP/1.1" + CRLF + "Host: h2:80" + CRLF + CRLF),
            (11, "GET /h HTTP/1.1" + CRLF + "host: H0:80" + CRLF + CRLF),
            (12, "GET /i HTTP/1.1" + CRLF + "Host: h3:80" + CRLF + CRLF),
        ],
        "request_id long, raw string",
    )
    got = {r.request_id: (r.status, r.url, r.hostport, r.dest_host, r.dest_port)
           for r in P.route_requests(log, P.effective_host_map(routes)).collect()}
    assert got[1] == ("routed", "/a", "h0:80", "b0", 8080)
    assert got[2] == ("unmapped", "/b", "h0", None, None)
    assert got[3] == ("unmapped", "/c", "*/*", None, None)
    assert got[4][0] == "malformed" and got[5][0] == "malformed"
    assert got[6] == ("oversize", None, None, None, None)
    assert got[7][0] == "malformed" and got[8][0] == "malformed"
    assert got[9] == ("routed", "/f?q=1", "h1:80", "b9", 9090)
    assert got[10] == ("routed", "/g", "h2:80", "b2", None)
    assert got[11][0] == "unmapped"
    assert got[12] == ("routed", "/i", "h3:80", "b3", None)


def test_tag_rules(spark):
    rows = [("u1", ["topic3", "topic3"]), ("u2", ["Topic3"]), ("u3", [" topic3"]), ("u4", []), ("u5", None),
            ("u6", ["x", "topic3"])]
    df = spark.createDataFrame([(u, "h", "a", dt.datetime(2026, 4, 1), t) for u, t in rows],
                               "url string, headline string, author string, published timestamp, tags array<string>")
    assert sorted(r.url for r in A.with_tag(df, "topic3").collect()) == ["u1", "u6"]
    assert A.with_tag(df, "topic").count() == 0
    assert A.with_tag(df, None).count() == 0


def test_date_bounds(spark):
    times = [dt.datetime(2026, 4, 1, 0, 0), dt.datetime(2026, 4, 29, 23, 59), dt.datetime(2026, 4, 30, 0, 0),
             dt.datetime(2026, 4, 30, 0, 0, 1), dt.datetime(2026, 3, 31, 23, 59, 59), None]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(times)], "url string, published timestamp")
    default = sorted(r.url for r in A.published_between(df, "2026-04-01", "2026-04-30").collect())
    whole = sorted(r.url for r in A.published_between(df, "2026-04-01", "2026-04-30", whole_end_day=True).collect())
    assert default == ["0", "1", "2"]
    assert whole == ["0", "1", "2", "3"]
