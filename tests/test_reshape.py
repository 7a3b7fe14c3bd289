import pytest
from pyspark.sql import types as T

from lakeward.operators import reshape
from lakeward.plans import reshape_jobs as R
from tests.helpers import assert_same_rows, duck, plan_text


def test_small_cases(spark, scratch):
    # invented wide rows covering leading zeros, null cells, negative numbers, dates and commas
    rows = [
        ("e1", "1", "2", "007", "t1"),
        ("e2", None, "2", "3", "t2"),
        ("e3", "-5", "2024-01-02", "x,y", "t3"),
        ("e4", None, None, None, "t4"),
        ("e4", None, None, None, "t4"),
    ]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["id", "a", "b", "c", "ts"]])
    df = spark.createDataFrame(rows, schema)
    got = reshape.to_long(df).collect()
    assert len(got) == 15
    assert ("e2", "a", None, "t2") in [tuple(r) for r in got]
    assert ("e3", "c", "x,y", "t3") in [tuple(r) for r in got]
    assert ("e1", "c", "007", "t1") in [tuple(r) for r in got]


def test_csv_round_trip_keeps_values(spark, scratch):
    # invented cells with quotes, newlines and padding
    rows = [("d1", ' padded ', 'say "hi"', "two\nlines", "t")]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["id", "a", "b", "c", "ts"]])
    long = reshape.to_long(spark.createDataFrame(rows, schema))
    out = f"{scratch}/long"
    reshape.write_long_csv(long, out)
    back = reshape.read_long_csv(spark, out, ["id", "attribute", "value", "ts"]).collect()
    assert_same_rows(back, long.collect())
    with pytest.raises(Exception):
        reshape.write_long_csv(long, out)


def test_read_wide_csv_no_inference(spark, scratch):
    path = f"{scratch}/wide.csv"
    with open(path, "w") as f:
        f.write('id,a,b,ts\ne1,007,"x,y",t1\ne2,,-5,t2\n')
    df = spark.read.option("header", True).csv(path)
    wide = reshape.read_wide_csv(spark, path)
    assert wide.columns == df.columns
    got = {tuple(r) for r in wide.collect()}
    assert ("e1", "007", "x,y", "t1") in got


def test_bad_inputs(spark):
    two = spark.createDataFrame([("a", "b")], "x string, y string")
    with pytest.raises(ValueError):
        reshape.to_long(two)
    bad = spark.createDataFrame([("a", "b", "c")], "attribute string, y string, z string")
    with pytest.raises(ValueError):
        reshape.to_long(bad)
    ok = spark.createDataFrame([("a", "b", "c")], "x string, y string, z string")
    with pytest.raises(ValueError):
        reshape.to_long(ok, attributes=["nope"])
    with pytest.raises(ValueError):
        reshape.to_long(ok, attributes=["x"])


def test_unpivot_plan_has_no_exchange(spark, sf001):
    plan = plan_text(R.wide_to_long_selected(spark, sf001))
    assert "Exchange" not in plan and "Python" not in plan and "Expand" in plan


@pytest.mark.parametrize(
    "job,sql",
    [
        (R.wide_csv_to_long_csv, R.WIDE_TO_LONG_SQL),
        (R.wide_to_long_selected, R.WIDE_TO_LONG_SELECTED_SQL),
        (R.attribute_value_profile, R.ATTRIBUTE_VALUE_PROFILE_SQL),
        (R.device_latest_attributes, R.DEVICE_LATEST_ATTRIBUTES_SQL),
    ],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duck(sf001, ["wide_readings"], sql))


def test_distinct_estimate_within_bound(spark, sf001):
    exact = {r[0]: r[4] for r in R.attribute_value_profile(spark, sf001).collect()}
    for attribute, est in R.attribute_distinct_approx(spark, sf001).collect():
        assert abs(est - exact[attribute]) <= 0.05 * exact[attribute]


def test_job_level_errors(spark, sf001, scratch):
    for bad in (["temp_c", "nope"], ["device"], ["recorded_at"]):
        with pytest.raises(ValueError):
            R.wide_to_long_selected(spark, sf001, attributes=bad)
    out = f"{scratch}/long"
    R.wide_csv_to_long_csv(spark, sf001, out_dir=out)
    with pytest.raises(Exception):
        R.wide_csv_to_long_csv(spark, sf001, out_dir=out)


def test_value_history_shuffles_once(spark):
    # invented readings: repeated, tied, empty, null and with unreadable times
    times = [f"2026-03-01 00:00:0{i}" for i in range(5)]
    rows = [("d", "a", "x", times[0]), ("d", "a", "x", times[0]), ("d", "a", "w", times[0]), ("d", "a", "x", "2026-03-01T00:00:01Z"),
            ("d", "a", "", times[2]), ("d", "a", None, times[3]), ("d", "a", "x", times[4]), ("d", "b", "x", times[1]),
            ("d", "a", "y", None), ("d", "a", "y", "soon"), (None, "a", "z", times[1]), (None, "a", "z", times[2])]
    found = reshape.value_history(spark.createDataFrame(rows, "device string, attribute string, value string, at string"), "device", "at")
    text = found.selectExpr("device", "attribute", "value", "string(valid_from)", "string(valid_to)", "readings")
    assert_same_rows(text.collect(), [
        ("d", "a", "x", times[0], times[2], 2), ("d", "a", "", times[2], times[4], 1), ("d", "a", "x", times[4], None, 1),
        ("d", "b", "x", times[1], None, 1), (None, "a", "z", times[1], None, 2)])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
