"""Duration profiles: mean log duration by calendar bucket, the log-duration
histogram, and log distance against log duration.

Every profile is a keyed aggregate with partial aggregation on each task, so
a bucket holding a large share of the trips never lands whole on one task.
The mean is the mean of the logs, not the log of the mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripflow import config
from tripflow.operators import derive

PROFILES = ("date", "weekday", "part_of_day", "weekend", "rush_hour")


def profile_keys() -> dict:
    """The bucket expression of each profile, over a frame with calendar
    columns."""
    return {
        "date": F.date_format("pickup_datetime", "yyyy-MM-dd"),
        "weekday": F.col("day_of_week"),
        "part_of_day": F.col("part_of_day"),
        "weekend": F.col("weekend_or_weekday"),
        "rush_hour": F.col("weekday_rush_hour"),
    }


def log_duration() -> Column:
    return F.ln(F.col("trip_duration"))


def mean_log_duration(df: DataFrame, key: Column | str, name: str | None = None) -> DataFrame:
    """``(key, n_trips, mean_log_duration)`` per value of ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    if name:
        k = k.alias(name)
    return df.groupBy(k).agg(F.count(F.lit(1)).alias("n_trips"),
                             F.avg(log_duration()).alias("mean_log_duration"))


def by_pickup_hour(trips: DataFrame) -> DataFrame:
    """Trips summed up per pickup hour: ``pickup_datetime`` (the start of the
    hour), ``n_trips``, and the number and sum of their log durations.

    Every calendar bucket is a set of whole hours, so these few rows stand for
    all trips in any calendar profile."""
    hour = (F.to_date("pickup_datetime").cast("timestamp_ntz")
            + F.make_dt_interval(hours=F.hour("pickup_datetime")))
    return (trips.groupBy(hour.alias("pickup_datetime"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.count(log_duration()).alias("n_logs"),
                 F.sum(log_duration()).alias("sum_log")))


def mean_of_hours(hours: DataFrame, *keys: Column) -> DataFrame:
    """``(*keys, n_trips, mean_log_duration)`` from rows of ``by_pickup_hour``."""
    return hours.groupBy(*keys).agg(
        F.sum("n_trips").alias("n_trips"),
        F.try_divide(F.sum("sum_log"), F.sum("n_logs")).alias("mean_log_duration"))


def duration_profiles(trips: DataFrame, mode: str = "calendar") -> DataFrame:
    """All five profiles in one pass: ``(profile, bucket, n_trips,
    mean_log_duration)``.

    The trips are scanned once and summed up per pickup hour; only those rows
    are expanded to one per profile.
    """
    return profiles_of_hours(by_pickup_hour(trips), mode)


def profiles_of_hours(hours: DataFrame, mode: str = "calendar") -> DataFrame:
    """The five profiles from rows of ``by_pickup_hour``."""
    with_cal = derive.with_calendar(hours, mode)
    long = with_cal.select(
        "n_trips", "n_logs", "sum_log",
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("profile"), expr.cast("string").alias("bucket"))
            for p, expr in profile_keys().items()
        ])).alias("p"),
    )
    return mean_of_hours(long, F.col("p.profile").alias("profile"),
                         F.col("p.bucket").alias("bucket"))


def log_duration_histogram(trips: DataFrame, bins: int = config.HISTOGRAM_BINS) -> DataFrame:
    """``bins`` equal-width bins of ln(duration) from its minimum to its
    maximum; the last bin also holds the maximum; empty bins count 0.

    One aggregate finds the range (two numbers reach the driver); the counts
    are then a keyed aggregate over at most ``bins`` keys, joined to the full
    list of bins so that empty ones appear.
    """
    x = log_duration()
    lo, hi = trips.agg(F.min(x), F.max(x)).first()
    spark = trips.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"),
                               F.lit(0).cast("bigint").alias("n_trips"))
    width = (hi - lo) / bins
    if width > 0:
        raw_bin = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
        bin_of = F.least(F.greatest(raw_bin, F.lit(0)), F.lit(bins - 1))
    else:
        bin_of = F.lit(0)
    counts = trips.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n_trips"))
    edges = all_bins.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
    )
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips")))


def log_duration_peak(histogram: DataFrame) -> DataFrame:
    """The fullest bin, ties to the lowest bin, with its centre in log and in
    seconds."""
    top = histogram.agg(F.min_by(F.struct("bin", "lower", "upper", "n_trips"),
                                 F.struct((-F.col("n_trips")).alias("neg"), F.col("bin"))).alias("b"))
    centre = (F.col("b.lower") + F.col("b.upper")) / 2
    return top.select(F.col("b.bin").alias("bin"), F.col("b.lower").alias("lower"),
                      F.col("b.upper").alias("upper"), centre.alias("centre"),
                      F.exp(centre).alias("centre_seconds"), F.col("b.n_trips").alias("n_trips"))


def log_log_pairs(trips: DataFrame) -> DataFrame:
    d = derive.with_distance(trips)
    return d.select("id", F.col("log_great_circle").alias("log_distance"), "log_duration")


def log_log_density(pairs: DataFrame, cells_per_unit: int = 10) -> DataFrame:
    """Trips per cell of a grid over (log distance, log duration)."""
    return (pairs.groupBy(
                F.floor(F.col("log_distance") * cells_per_unit).cast("int").alias("distance_cell"),
                F.floor(F.col("log_duration") * cells_per_unit).cast("int").alias("duration_cell"))
            .agg(F.count(F.lit(1)).alias("n_trips")))


def log_log_fit(pairs: DataFrame) -> DataFrame:
    """Least-squares line of log duration on log distance, in one aggregate."""
    x, y = F.col("log_distance"), F.col("log_duration")
    stats = pairs.agg(F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("vx"),
                      F.covar_pop(x, y).alias("cxy"), F.avg(x).alias("mx"),
                      F.avg(y).alias("my"), F.corr(x, y).alias("r"))
    defined = F.col("vx") > 0
    slope = F.when(defined, F.col("cxy") / F.col("vx"))
    return stats.select(
        "n",
        slope.alias("slope"),
        F.when(defined, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(defined, F.col("r") * F.col("r")).alias("r2"),
    )


def duration_quantiles(trips: DataFrame, key: Column | str,
                       quantiles=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of duration per ``key`` with one mergeable sketch
    per group (rank error about 1 / accuracy), plus the exact count."""
    k = F.col(key) if isinstance(key, str) else key
    qs = F.percentile_approx("trip_duration", list(quantiles), accuracy)
    out = trips.groupBy(k).agg(F.count(F.lit(1)).alias("n_trips"), qs.alias("q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return out.select(*[c for c in out.columns if c not in ("q",)],
                      *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def speed_envelope(trips: DataFrame) -> DataFrame:
    """Per whole kilometre of great-circle distance: trips, their median, 99th
    percentile and greatest speed, each the speed of some trip.

    Exact ranks without sorting a band in one task: trips are counted per
    hundredth of a km/h, which says where both ranks fall, and only the speeds in
    those two places are ranked one by one.
    """
    km = F.col("great_circle_km")
    speeds = derive.with_distance(trips).select(
        F.floor(km).cast("int").alias("km_band"),
        (km / (F.col("trip_duration") / 3600.0)).alias("speed"))
    speeds = speeds.withColumn("step", F.floor(F.col("speed") * 100))
    steps = speeds.groupBy("km_band", "step").agg(F.count(F.lit(1)).alias("n"),
                                                  F.max("speed").alias("top"))
    band = Window.partitionBy("km_band")
    steps = steps.withColumns({"before": F.sum("n").over(band.orderBy("step")) - F.col("n"),
                               "total": F.sum("n").over(band)})
    ranks = {}
    for percent in (50, 99):
        rank = F.expr(f"({percent} * total + 99) div 100") - F.col("before")
        ranks[f"rank_{percent}"] = F.when((rank > 0) & (rank <= F.col("n")), rank)
    # At most two rows per whole kilometre up to half the Earth's circumference.
    places = F.broadcast(steps.select("km_band", "step", *[r.alias(c) for c, r in ranks.items()])
                         .filter(F.coalesce(*ranks).isNotNull()))
    near = speeds.join(places, ["km_band", "step"]).groupBy("km_band", "step", *ranks, "speed").count()
    up_to = F.sum("count").over(Window.partitionBy("km_band", "step").orderBy("speed"))
    found = near.withColumn("up_to", up_to).groupBy("km_band").agg(
        F.min(F.when(F.col("up_to") >= F.col("rank_50"), F.col("speed"))).alias("median_speed_kmh"),
        F.min(F.when(F.col("up_to") >= F.col("rank_99"), F.col("speed"))).alias("p99_speed_kmh"))
    bands = steps.groupBy("km_band").agg(F.sum("n").alias("n_trips"), F.max("top").alias("top_speed_kmh"))
    return bands.join(found, "km_band").select("km_band", "n_trips", "median_speed_kmh",
                                               "p99_speed_kmh", "top_speed_kmh")
