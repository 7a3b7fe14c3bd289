import random

import pytest

from lakeward.streaming.live_lookup import ChangeLog, live_lookup
from tests.helpers import plan_text

EVENTS = "at long, id string, change struct<email: string>"


def test_batches_equal_a_plain_replay(spark, tmp_path):
    """Six batches, one of them replayed, with a key that has most of the rows."""
    r = random.Random(4)
    records = {"much": ("a", "m@x"), "seldom": ("b", None)}
    table = spark.createDataFrame([(k, *v) for k, v in records.items()], "id string, name string, email string")
    log, now, counts = ChangeLog(spark, str(tmp_path)), dict(records), {}
    for batch_id in range(6):
        rows, expected = [], []
        for at in sorted(r.sample(range(10**12), 400)):
            key = r.choices(["much", "seldom", "new", None], [20, 3, 3, 1])[0]
            if r.random() < 0.3:
                email = r.choice([None, f"{at}@x"])
                rows.append((at, key, (email,)))
                if key is not None:
                    now[key] = (now.get(key, (None, None))[0], email)
                    counts[key] = counts.get(key, 0) + 1
            else:
                rows.append((at, key, None))
                expected.append((at, key, key in now, *now.get(key, (None, None)), counts.get(key, 0)))
        r.shuffle(rows)
        events = spark.createDataFrame(rows, EVENTS)
        for _ in range(2 if batch_id == 4 else 1):
            found = live_lookup(events, batch_id, log, table, "id", "at")
            assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("first", [True, False])
def test_no_python_for_each_key(spark, tmp_path, first):
    log = ChangeLog(spark, str(tmp_path))
    events = spark.range(100).selectExpr("id AS at", "string(id % 7) AS id", "if(id % 3 = 0, struct(string(id) AS email), null) AS change")
    records = spark.range(5).selectExpr("string(id) AS id", "'x' AS email")
    found = live_lookup(events, 0, log, records, "id", "at")
    if not first:
        found = live_lookup(events, 1, log, records, "id", "at")
    assert found.count() == 66
    assert "Python" not in plan_text(found) and "Pandas" not in plan_text(found)
