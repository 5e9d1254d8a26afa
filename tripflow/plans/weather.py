"""Jobs over the hourly weather and its attachment to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions import text
from tripflow.operators import derive, profiles, weather as wx
from tripflow.plans import common
from tripflow.sources import tables

ATTACHED = ("id", "pickup_datetime", "hour", "obs_seq", "temperature", "pressure",
            "precipitation")


def read_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observations in file order, rows never merged."""
    return common.weather(spark, tables_dir)


def weather_bad_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather fields whose text is not a usable number."""
    return wx.weather_bad_values(tables.weather_hourly(spark, tables_dir))


def weather_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first observation of each hour in file order."""
    return wx.weather_lookup(common.weather(spark, tables_dir))


def weather_duplicate_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours the station reports more than once."""
    return wx.weather_duplicate_hours(common.weather(spark, tables_dir))


def attach_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept trip with the first observation of its pickup hour."""
    out = wx.attach_weather(common.kept_trips(spark, tables_dir), common.weather(spark, tables_dir))
    return out.select(*ATTACHED)


def left_join_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept trip with every observation of its pickup hour."""
    out = wx.left_join_weather(common.kept_trips(spark, tables_dir),
                               common.weather(spark, tables_dir))
    return out.select(*ATTACHED)


def trips_without_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date, kept trips and those with no observation for their
    hour."""
    return wx.trips_without_weather(common.kept_trips(spark, tables_dir),
                                    common.weather(spark, tables_dir))


def weather_hour_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept trip with its pickup hour as the weather file's text key."""
    return derive.with_hour_key(common.kept_trips(spark, tables_dir)).select(
        "id", "pickup_datetime", "hour_key")


def weather_gap_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather field, the pickup hours of kept trips that get no value
    for it from the lookup, and how many trips each such hour holds."""
    return wx.weather_gap_hours(common.kept_trips(spark, tables_dir),
                                common.weather(spark, tables_dir))


def duration_by_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log duration in dry, wet and unknown pickup hours."""
    attached = wx.attach_weather(common.kept_trips(spark, tables_dir),
                                 common.weather(spark, tables_dir))
    return profiles.mean_log_duration(attached, wx.rain_class(), "rain")


def weather_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips with only the weather already observed at their pickup, as a model
    that predicts at the pickup would have it."""
    observed = wx.observed_at(text.parse_hour_key("hour_key")).alias("observed_at")
    weather = wx.read_weather(tables.weather_hourly(spark, tables_dir), keep=[observed])
    return wx.weather_as_of(common.kept_trips(spark, tables_dir).select("id", "pickup_datetime"), weather)


# DuckDB statements stating what each job above returns; the tests compare
# each job with its statement.

_W = f"WITH {common.TYPED_WEATHER_SQL}"
_KW = f"WITH {common.KEPT_TRIPS_SQL}, {common.TYPED_WEATHER_SQL}, {common.WEATHER_LOOKUP_SQL}"

READ_WEATHER_SQL = f"{_W} SELECT * FROM weather"

WEATHER_BAD_VALUES_SQL = f"""SELECT obs_seq, hour_key, 'temperature' AS field, temperature AS value
FROM weather_hourly WHERE ({common.TEMPERATURE_SQL}) IS NULL
UNION ALL
SELECT obs_seq, hour_key, 'pressure', pressure FROM weather_hourly
WHERE ({common.PRESSURE_SQL}) IS NULL
UNION ALL
SELECT obs_seq, hour_key, 'precipitation', precipitation FROM weather_hourly
WHERE ({common.PRECIPITATION_SQL}) IS NULL"""

WEATHER_LOOKUP_QUERY_SQL = f"{_W}, {common.WEATHER_LOOKUP_SQL} SELECT * FROM lookup"

WEATHER_DUPLICATE_HOURS_SQL = f"""{_W}
SELECT hour, CAST(count(*) AS BIGINT) AS n_obs, min(obs_seq) AS first_obs_seq,
       max(obs_seq) AS last_obs_seq
FROM weather WHERE hour IS NOT NULL GROUP BY hour HAVING count(*) > 1"""

ATTACH_WEATHER_SQL = f"""{_KW}
SELECT k.id, k.pickup_datetime, date_trunc('hour', k.pickup_datetime) AS hour, l.obs_seq,
       l.temperature, l.pressure, l.precipitation
FROM kept k LEFT JOIN lookup l ON l.hour = date_trunc('hour', k.pickup_datetime)"""

LEFT_JOIN_WEATHER_SQL = f"""WITH {common.KEPT_TRIPS_SQL}, {common.TYPED_WEATHER_SQL}
SELECT k.id, k.pickup_datetime, date_trunc('hour', k.pickup_datetime) AS hour, w.obs_seq,
       w.temperature, w.pressure, w.precipitation
FROM kept k LEFT JOIN weather w ON w.hour = date_trunc('hour', k.pickup_datetime)"""

TRIPS_WITHOUT_WEATHER_SQL = f"""WITH {common.KEPT_TRIPS_SQL}, {common.TYPED_WEATHER_SQL},
hours AS (SELECT DISTINCT hour FROM weather WHERE hour IS NOT NULL)
SELECT CAST(k.pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(*) FILTER (WHERE h.hour IS NULL) AS BIGINT) AS n_without_weather
FROM kept k LEFT JOIN hours h ON h.hour = date_trunc('hour', k.pickup_datetime)
GROUP BY 1"""

WEATHER_HOUR_KEY_SQL = f"""WITH {common.KEPT_TRIPS_SQL}
SELECT id, pickup_datetime, strftime(pickup_datetime, '%-m/%-d/%Y %-H:00') AS hour_key FROM kept"""

DURATION_BY_RAIN_SQL = f"""{_KW}
SELECT CASE WHEN l.precipitation > 0 THEN 'wet' WHEN l.precipitation = 0 THEN 'dry'
            ELSE 'unknown' END AS rain,
       CAST(count(*) AS BIGINT) AS n_trips, avg(ln(k.trip_duration)) AS mean_log_duration
FROM kept k LEFT JOIN lookup l ON l.hour = date_trunc('hour', k.pickup_datetime)
GROUP BY 1"""

WEATHER_GAP_HOURS_SQL = f"""{_KW},
per_hour AS (SELECT date_trunc('hour', pickup_datetime) AS hour, count(*) AS n FROM kept GROUP BY 1),
j AS (SELECT p.hour, p.n, l.obs_seq, l.temperature, l.pressure, l.precipitation
      FROM per_hour p LEFT JOIN lookup l ON l.hour = p.hour)
SELECT 'temperature' AS field, hour, obs_seq IS NOT NULL AS observed, CAST(n AS BIGINT) AS n_trips
FROM j WHERE temperature IS NULL
UNION ALL
SELECT 'pressure', hour, obs_seq IS NOT NULL, CAST(n AS BIGINT) FROM j WHERE pressure IS NULL
UNION ALL
SELECT 'precipitation', hour, obs_seq IS NOT NULL, CAST(n AS BIGINT) FROM j
WHERE precipitation IS NULL"""


def _as_of_sql(field: str, value: str) -> str:
    """The latest value of a field observed up to two hours before the pickup."""
    return f"""{field}_at AS (
    SELECT observed_at, arg_min({value}, obs_seq) AS v FROM observed
    WHERE {value} IS NOT NULL AND observed_at IS NOT NULL GROUP BY 1),
{field}_of AS (
    SELECT k.rn, CASE WHEN o.observed_at >= k.pickup_datetime - INTERVAL 2 HOUR THEN o.v END AS {field}
    FROM kept_n k ASOF LEFT JOIN {field}_at o ON k.pickup_datetime >= o.observed_at)"""


WEATHER_AS_OF_SQL = f"""WITH {common.KEPT_TRIPS_SQL}, {common.KEPT_NUMBERED_SQL},
observed AS (
    SELECT *, CAST(CAST(try_strptime(trim(hour_key), '%m/%d/%Y %H:%M') AS DATE) AS TIMESTAMP)
              + (try_strptime(upper(trim(obs_time)), '%I:%M %p') - TIMESTAMP '1900-01-01') AS observed_at
    FROM weather_hourly),
{_as_of_sql("temperature", common.TEMPERATURE_SQL)},
{_as_of_sql("pressure", common.PRESSURE_SQL)},
{_as_of_sql("precipitation", common.PRECIPITATION_SQL)}
SELECT k.id, k.pickup_datetime, temperature, pressure, precipitation
FROM kept_n k JOIN temperature_of USING (rn) JOIN pressure_of USING (rn) JOIN precipitation_of USING (rn)"""
