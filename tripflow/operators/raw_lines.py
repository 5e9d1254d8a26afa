"""Raw trips CSV lines: splitting, typing and quarantining.

Every step is a built-in string function over the line column (regular
expressions, ``regexp_extract_all``, ``transform``), so parsing runs inside
the JVM across all tasks and never calls Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripflow.functions import text
from tripflow.operators.joins import broadcast_if_small
from tripflow.schemas import CSV_TRIP_COLUMNS

HEADER = ",".join(CSV_TRIP_COLUMNS)
BOM = "\ufeff"

# One field per match over the line with a comma put in front: a comma, then
# either a double-quoted run (commas inside allowed, any text after the closing
# quote kept) or a run without commas.  Every match starts with a comma, so no
# match is empty and every engine splits the same way.
FIELD_PATTERN = r',("[^"]*"[^,]*|[^,]*)'

INT_FIELDS = {"vendor_id": "int", "passenger_count": "int", "trip_duration": "bigint"}
DECIMAL_FIELDS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
TIME_FIELDS = ("pickup_datetime", "dropoff_datetime")
TEXT_FIELDS = ("id", "store_and_fwd_flag")


def split_raw_lines(lines: DataFrame) -> DataFrame:
    """Drop every line equal to its file's first line (taken exactly), then
    split the rest at every comma, without quoting rules.

    The first lines are one row per file; they are counted and broadcast when
    small, else joined by shuffle on the file name.
    """
    headers = broadcast_if_small(
        lines.filter(F.col("line_no") == 1)
        .select("file_name", F.col("value").alias("header")))
    kept = (lines.join(headers, "file_name", "left")
            .filter(F.col("header").isNull() | (F.col("value") != F.col("header"))))
    fields = F.split(F.col("value"), ",", -1)
    return kept.select("line_id", "file_name", "line_no",
                       F.size(fields).alias("n_fields"), fields.alias("fields"))


def prepared_value(value: Column | str = "value") -> Column:
    """The line without one leading byte-order mark and one trailing carriage
    return."""
    v = F.col(value) if isinstance(value, str) else value
    v = F.when(v.startswith(BOM), F.substring(v, 2, 1 << 30)).otherwise(v)
    return F.regexp_replace(v, r"\r\z", "")


def quoted_fields(line: Column) -> Column:
    """Quote-aware split; quotes around a field are removed and every field is
    trimmed of spaces."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.trim(F.regexp_replace(f, r'(?s)^"(.*)"$', "$1")))


def _typed(name: str, raw: Column) -> Column:
    """The typed value of one field, null when the field is empty or does not
    read as its type."""
    if name in INT_FIELDS:
        val = text.parse_integer(raw, INT_FIELDS[name])
    elif name in DECIMAL_FIELDS:
        val = text.parse_decimal(raw)
    elif name in TIME_FIELDS:
        val = text.parse_datetime(raw)
    else:
        val = raw
    return F.when(raw != "", val)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Judge every line: ``kind`` is ``blank``, ``header``, ``parsed`` or
    ``quarantined``; quarantined lines carry a ``reason`` (``field_count`` or
    ``bad_value``) and parsed lines the eleven typed fields.

    Computed in stages (fields, then typed values, then the verdict) so that
    each expensive expression is evaluated once per line.  A field reads when
    it is empty (null) or its typed value is not null.
    """
    n = len(CSV_TRIP_COLUMNS)
    split = (lines.withColumn("_line", prepared_value("value"))
             .withColumn("_f", quoted_fields(F.col("_line"))))
    staged = split.withColumns({
        **{f"_r_{c}": F.try_element_at(F.col("_f"), F.lit(i + 1))
           for i, c in enumerate(CSV_TRIP_COLUMNS)},
        "_n": F.size("_f"),
        "_blank": F.trim(F.col("_line")) == "",
        "_header": F.col("_line") == HEADER,
    })
    staged = staged.withColumns({f"_v_{c}": _typed(c, F.col(f"_r_{c}")) for c in CSV_TRIP_COLUMNS})
    ok = F.lit(True)
    for c in CSV_TRIP_COLUMNS:
        ok = ok & ((F.col(f"_r_{c}") == "") | F.col(f"_v_{c}").isNotNull())
    staged = staged.withColumn("kind", F.when(F.col("_blank"), "blank")
                               .when(F.col("_header"), "header")
                               .when((F.col("_n") == n) & ok, "parsed")
                               .otherwise("quarantined"))
    reason = (F.when(F.col("kind") != "quarantined", F.lit(None))
              .when(F.col("_n") != n, "field_count")
              .otherwise("bad_value"))
    return staged.select(
        *lines.columns, "kind", reason.alias("reason"),
        *[F.when(F.col("kind") == "parsed", F.col(f"_v_{c}")).alias(c) for c in CSV_TRIP_COLUMNS])


def parse_trip_lines(classified: DataFrame) -> DataFrame:
    """The typed trips of the lines judged ``parsed``."""
    return (classified.filter(F.col("kind") == "parsed")
            .select("file_name", "line_no", *CSV_TRIP_COLUMNS))


def trip_line_quarantine(classified: DataFrame) -> DataFrame:
    """The lines judged ``quarantined``, with the reason and the original
    text."""
    return (classified.filter(F.col("kind") == "quarantined")
            .select("line_id", "file_name", "line_no", "reason", "value"))
