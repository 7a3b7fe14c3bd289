"""Article revisions, and one store searched after a batch and a stream load."""

from lakeward.operators import articles as A


def test_revisions_of_made_up_fetches(spark):
    rows = [  # invented for this test
        ("u", 1, "2026-01-01", "a", None, ["x"]), ("u", 2, "2026-01-02", "a", None, ["x"]),
        ("u", 4, "2026-01-03", "b", "me", ["x"]), ("u", 3, "2026-01-03", "a", None, ["x", "x"]),
        ("u", 5, "2026-01-04", "a", None, ["x"]), ("v", 6, "2026-01-01", None, None, None)]
    fetched = spark.createDataFrame(rows, "url string, fetch_id long, day string, headline string, author string, tags array<string>")
    fetched = fetched.selectExpr("*", "timestamp(day) AS fetched_at", "timestamp(null) AS published")
    got = {(r.url, r.revision, r.fetch_id, tuple(r.changed)) for r in A.revisions(fetched).collect()}
    assert got == {("u", 1, 1, ()), ("u", 2, 3, ("tags",)), ("u", 3, 4, ("headline", "author", "tags")),
                   ("u", 4, 5, ("headline", "author")), ("v", 1, 6, ())}
