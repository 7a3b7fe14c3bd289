"""Jobs over wide sensor rows (``wide_readings``: device, eight attributes, recorded_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import reshape
from lakeward.operators.large_csv import read_large_csv
from lakeward.sources.tables import read_table
from lakeward.workspace import new_output_dir

WIDE_TABLE = "wide_readings"
ATTRIBUTES = ["temp_c", "humidity", "battery", "status", "fw_version", "location", "reading_code", "note"]


def _long_rows_sql(attributes) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT device, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, recorded_at FROM {WIDE_TABLE}"
        for a in attributes
    )


# every wide row once per attribute, values as text, nulls kept
WIDE_TO_LONG_SQL = _long_rows_sql(ATTRIBUTES)

# only the chosen attributes
WIDE_TO_LONG_SELECTED_SQL = _long_rows_sql(["temp_c", "humidity", "fw_version"])

# cells, nulls, empties and exact distinct values per attribute
ATTRIBUTE_VALUE_PROFILE_SQL = f"""
SELECT attribute, count(*) AS cells, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value = '') AS empties, count(DISTINCT value) AS distinct_values
FROM ({WIDE_TO_LONG_SQL}) GROUP BY attribute
"""

_TIMED_SQL = f"""
WITH long AS ({WIDE_TO_LONG_SQL}),
timed AS (
  SELECT device, attribute, value,
         CASE WHEN regexp_full_match(recorded_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(recorded_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
                THEN try_strptime(recorded_at, '%Y-%m-%dT%H:%M:%SZ') END AS rec_at
  FROM long WHERE value IS NOT NULL)
"""

# newest non-null value per device and attribute; ties to the greatest value
DEVICE_LATEST_ATTRIBUTES_SQL = f"""{_TIMED_SQL}
SELECT device, attribute, max({{'a': rec_at, 'v': value}}).v AS latest_value, max(rec_at) AS latest_at
FROM timed WHERE rec_at IS NOT NULL GROUP BY device, attribute
"""

# runs of equal values per device and attribute
DEVICE_ATTRIBUTE_HISTORY_SQL = f"""{_TIMED_SQL},
each AS (SELECT device, attribute, rec_at, max(value) AS value FROM timed WHERE rec_at IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY device, attribute ORDER BY rec_at) AS starts FROM each),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY device, attribute ORDER BY rec_at) AS run FROM marked)
SELECT device, attribute, any_value(value) AS value, min(rec_at) AS valid_from,
       lead(min(rec_at)) OVER (PARTITION BY device, attribute ORDER BY run) AS valid_to, count(*) AS readings
FROM numbered GROUP BY device, attribute, run
"""


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sensor rows, every column text."""
    return read_table(spark, data_dir, WIDE_TABLE)


def wide_csv_to_long_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         num_files: int | None = None) -> DataFrame:
    """Unpivot every wide row into eight long rows and write them as header-less CSV.

    Fails if ``out_dir`` exists.  Returns the long rows that were written.
    """
    long = reshape.to_long(wide_table(spark, data_dir))
    reshape.write_long_csv(long, out_dir or new_output_dir(spark, "wide_csv_to_long_csv"), num_files)
    return long


def wide_to_long_selected(spark: SparkSession, data_dir: str,
                          attributes=("temp_c", "humidity", "fw_version")) -> DataFrame:
    """Long rows for the chosen attributes only; the expansion itself is pruned."""
    return reshape.to_long(wide_table(spark, data_dir), "device", "recorded_at", list(attributes))


def attribute_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, empty and distinct-value counts per attribute of the long rows."""
    return reshape.attribute_profile(reshape.to_long(wide_table(spark, data_dir)))


def attribute_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per attribute (a HyperLogLog sketch, below 1% standard error)."""
    return reshape.attribute_distinct_estimate(reshape.to_long(wide_table(spark, data_dir)))


def device_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null value of every attribute of every device."""
    long = reshape.to_long(wide_table(spark, data_dir))
    return reshape.latest_values(long, "device", "recorded_at")


def device_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value each attribute of each device held, from when to when."""
    return reshape.value_history(reshape.to_long(wide_table(spark, data_dir)), "device", "recorded_at")


def csv_files_to_long_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None, large_files: bool = False) -> DataFrame:
    """Headered CSV files of wide rows to long rows in header-less CSV, empty cells as nulls.

    With ``large_files`` many tasks read each file (:mod:`lakeward.operators.large_csv`).  Fails if ``out_dir`` exists.  Returns the long rows as the written files hold them.
    """
    wide = read_large_csv(spark, csv_dir) if large_files else reshape.read_wide_csv(spark, csv_dir)
    wide = wide.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in wide.columns])
    long = reshape.to_long(wide)
    out_dir = out_dir or new_output_dir(spark, "csv_files_to_long_csv")
    reshape.write_long_csv(long, out_dir)
    return reshape.read_long_csv(spark, out_dir, long.columns)
