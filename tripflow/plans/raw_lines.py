"""Jobs over the raw trips CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow import session
from tripflow.plans import common
from tripflow.operators import clean, raw_lines, weather as wx
from tripflow.schemas import CSV_TRIP_COLUMNS
from tripflow.sources import tables


def split_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines split at every comma, each file's header lines dropped."""
    return raw_lines.split_raw_lines(tables.trip_csv_lines(spark, tables_dir))


def parse_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Judge every line once and write all judged lines as one dataset
    partitioned by ``kind``: ``kind=parsed`` holds the typed trips,
    ``kind=quarantined`` the quarantine, and blank and header lines their own
    small partitions.  One pass over the lines; writing every kind (rather
    than filtering first) keeps the optimizer from copying the whole verdict
    expression into a filter."""
    judged = raw_lines.classify_lines(tables.trip_csv_lines(spark, tables_dir))
    path = f"{out_dir}/lines_by_kind"
    judged.write.mode("overwrite").partitionBy("kind").parquet(path)
    return path


def _read_kind(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/lines_by_kind").filter(F.col("kind") == kind)


def parse_trip_lines(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Typed trips from the raw lines with the fixed eleven-column schema;
    lines that do not parse go to the quarantine."""
    out_dir = out_dir or session.new_run_dir(spark, "parse_trip_lines")
    parse_lines(spark, tables_dir, out_dir)
    return raw_lines.parse_trip_lines(_read_kind(spark, out_dir, "parsed"))


def trip_line_quarantine(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Raw lines that are neither header, blank nor parsable, with the
    reason."""
    out_dir = out_dir or session.new_run_dir(spark, "trip_line_quarantine")
    parse_lines(spark, tables_dir, out_dir)
    return raw_lines.trip_line_quarantine(_read_kind(spark, out_dir, "quarantined"))


def load_trip_files(spark: SparkSession, trips_path: str, weather_path: str,
                    out_dir: str | None = None) -> DataFrame:
    """Start the study from its files: plausible trips of the trips CSV files,
    each with the first observation of its pickup hour in the station's files.

    Header, blank and unreadable lines give no trip.  The judged lines are
    written by kind, so the unreadable ones can be looked at.
    """
    out_dir = out_dir or session.new_run_dir(spark, "load_trip_files")
    judged = raw_lines.classify_lines(tables.read_trip_lines(spark, trips_path))
    judged.write.partitionBy("kind").parquet(f"{out_dir}/lines_by_kind")
    kept = clean.clean_trips(_read_kind(spark, out_dir, "parsed").select(*CSV_TRIP_COLUMNS))
    observed = wx.read_weather(tables.read_weather_csv(spark, weather_path))
    return wx.attach_weather(kept, observed).select(*CSV_TRIP_COLUMNS, *wx.WEATHER_FIELDS)


# DuckDB statements stating what each job above returns; the tests compare
# each job with its statement.

SPLIT_RAW_LINES_SQL = """WITH h AS (SELECT file_name, value AS header FROM trip_csv_lines WHERE line_no = 1)
SELECT l.line_id, l.file_name, l.line_no, CAST(len(string_split(l.value, ',')) AS INTEGER) AS n_fields,
       string_split(l.value, ',') AS fields
FROM trip_csv_lines l LEFT JOIN h USING (file_name)
WHERE h.header IS NULL OR l.value <> h.header"""

_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_TS = "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"


def _typed_sql(i: int, kind: str) -> str:
    f = f"f[{i + 1}]"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({f}, {_INT}) THEN TRY_CAST({f} AS INTEGER) END"
    if kind == "bigint":
        return f"CASE WHEN regexp_full_match({f}, {_INT}) THEN TRY_CAST({f} AS BIGINT) END"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({f}, {_DEC}) THEN TRY_CAST({f} AS DOUBLE) END"
    if kind == "ts":
        return (f"CASE WHEN regexp_full_match({f}, {_TS}) "
                f"THEN CAST(try_strptime({f}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END")
    return f


_KINDS = ("text", "int", "ts", "ts", "int", "double", "double", "double", "double", "text", "bigint")
_NAMES = ("id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
          "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
          "store_and_fwd_flag", "trip_duration")
_TYPED = ",\n           ".join(
    f"CASE WHEN f[{i + 1}] = '' THEN NULL ELSE {_typed_sql(i, k)} END AS {n}"
    for i, (k, n) in enumerate(zip(_KINDS, _NAMES)))
_OK = " AND ".join(f"(f[{i + 1}] = '' OR ({_typed_sql(i, k)}) IS NOT NULL)"
                   for i, k in enumerate(_KINDS))

_JUDGED = f"""WITH prepared AS (
    SELECT *, regexp_replace(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END,
                             '\\r$', '') AS line
    FROM trip_csv_lines),
split AS (
    SELECT *, list_transform(regexp_extract_all(',' || line, ',("[^"]*"[^,]*|[^,]*)', 1),
                             lambda x: trim(regexp_replace(x, '(?s)^"(.*)"$', '\\1'))) AS f
    FROM prepared),
judged AS (
    SELECT *, CASE WHEN trim(line) = '' THEN 'blank'
                   WHEN line = '{raw_lines.HEADER}' THEN 'header'
                   WHEN len(f) = 11 AND {_OK} THEN 'parsed'
                   ELSE 'quarantined' END AS kind
    FROM split)"""

PARSE_TRIP_LINES_SQL = f"""{_JUDGED}
SELECT file_name, line_no,
           {_TYPED}
FROM judged WHERE kind = 'parsed'"""

TRIP_LINE_QUARANTINE_SQL = f"""{_JUDGED}
SELECT line_id, file_name, line_no,
       CASE WHEN len(f) <> 11 THEN 'field_count' ELSE 'bad_value' END AS reason, value
FROM judged WHERE kind = 'quarantined'"""


def csv_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning outcomes of the trips parsed from the raw CSV lines, per
    source file: how many parsed rows the cleaning rules keep, and how many
    each rule rejects (all four outcomes for every file, zero-filled).

    The verdict goes into the conditional counts rather than a filter, so the
    line classification is computed once per line."""
    judged = raw_lines.classify_lines(tables.trip_csv_lines(spark, tables_dir))
    outcome = F.when(F.col("kind") == "parsed",
                     F.coalesce(clean.rejection_reason(), F.lit("kept")))
    counts = judged.withColumn("_outcome", outcome).groupBy("file_name").agg(*[
        F.count(F.when(F.col("_outcome") == o, 1)).alias(o) for o in clean.OUTCOMES])
    stack = "stack({n}, {pairs}) as (outcome, n_rows)".format(
        n=len(clean.OUTCOMES), pairs=", ".join(f"'{o}', `{o}`" for o in clean.OUTCOMES))
    return counts.selectExpr("file_name", stack)


CSV_REJECTION_SUMMARY_SQL = f"""{_JUDGED},
parsed AS (SELECT file_name,
           {_TYPED}
           FROM judged WHERE kind = 'parsed'),
o AS (SELECT file_name, coalesce({common.REJECTION_REASON_SQL}, 'kept') AS outcome FROM parsed),
names AS (SELECT * FROM (VALUES ('kept'), ('duration'), ('stationary'), ('bbox')) v(outcome)),
files AS (SELECT DISTINCT file_name FROM trip_csv_lines)
SELECT f.file_name, n.outcome, CAST(count(o.outcome) AS BIGINT) AS n_rows
FROM files f CROSS JOIN names n
LEFT JOIN o ON o.file_name = f.file_name AND o.outcome = n.outcome
GROUP BY f.file_name, n.outcome"""
