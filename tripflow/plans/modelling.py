"""Feature table, model input, and the duration models with their reports.

A ``ModelStudy`` holds the model rows of one configuration (calendar mode,
how the holdout is cut, which rows the category index counts).  The rows are
persisted while a job fits and scores, and released when it ends; per-trip
outputs are written to the shared folder and read back, so a returned frame
never depends on released data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tripflow import config, session
from tripflow.operators import derive, features as feat, intervals, models
from tripflow.operators.joins import collect_small, fixed_partitions
from tripflow.plans import common
from tripflow.sources import sinks


class ModelStudy:
    """Model rows, category index and assembled slots for one configuration.

    ``mode`` picks the calendar (``calendar`` or ``legacy``); in legacy mode
    the holdout cuts at day of month 24 and the index counts all rows;
    otherwise it cuts at the date and counts training rows only.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, mode: str = "calendar",
                 extra: Sequence[str] = (), kept: DataFrame | None = None,
                 weather: DataFrame | None = None):
        """Read kept trips and weather from ``tables_dir``, or take them as
        ``kept`` and ``weather``."""
        self.spark = spark
        self.mode = mode
        self.extra = tuple(extra)
        if kept is None:
            kept = common.kept_trips(spark, tables_dir)
        if weather is None:
            weather = common.weather(spark, tables_dir)
        table = feat.trip_features(kept, weather, mode, keep=("pickup_datetime", "uploaded_at"))
        rows = derive.with_split(feat.complete_rows(table), mode=mode)
        rows = rows.withColumn("part_of_day_", F.col("part_of_day"))
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        counted = self.rows if mode == "legacy" else self.rows.filter(F.col("split") == "train")
        self.index = feat.index_categories(counted)
        self.n_slots = len(feat.slot_names(self.index, self.extra))
        self.assembled = feat.assemble(self.rows, self.index, self.extra,
                                       keep=("part_of_day_", "pickup_datetime", "uploaded_at"))

    def names(self) -> list[str]:
        return feat.slot_names(self.index, self.extra)

    def train(self) -> DataFrame:
        return self.assembled.filter(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.assembled.filter(F.col("split") == "test")

    def fit_linear(self) -> models.LinearModel:
        return models.fit_linear(self.train(), self.n_slots)

    def linear_predictions(self, model: models.LinearModel) -> DataFrame:
        return self.test().select("id", F.col("label").alias("actual"),
                                  model.predict().alias("prediction"), "features",
                                  F.col("part_of_day_").alias("part_of_day"))

    def in_fit_order(self, train: DataFrame) -> DataFrame:
        """``train`` in an order that doesn't depend on how the trips are stored."""
        # A total order up to identical rows.
        order = ("id", "uploaded_at", "pickup_datetime", "label")
        return fixed_partitions(train, order)

    def fit_forest(self, train: DataFrame | None = None, **size):
        """A forest on ``train`` (by default all training rows), the same however
        the trips are stored."""
        return models.fit_forest(self.in_fit_order(self.train() if train is None else train), **size)

    def forest_predictions(self, model) -> DataFrame:
        scored = models.predict_forest(model, self.test())
        return scored.select("id", F.col("label").alias("actual"), "prediction", "features",
                             F.col("part_of_day_").alias("part_of_day"))

    def close(self) -> None:
        self.rows.unpersist()


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    return spark.read.parquet(sinks.write_table(df, path))


def _materialise(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(collect_small(df, "model result"), df.schema)


PRED = ("id", "actual", "prediction")


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15-column feature table of kept trips (real calendar)."""
    return feat.trip_features(common.kept_trips(spark, tables_dir),
                              common.weather(spark, tables_dir), "calendar")


def trip_features_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with the legacy day-of-month calendar."""
    return feat.trip_features(common.kept_trips(spark, tables_dir),
                              common.weather(spark, tables_dir), "legacy")


def model_row_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date: kept trips, those with every numeric model input
    (passengers and the pickup hour's temperature, pressure and
    precipitation), and their share, i.e. the rows the models can use."""
    table = feat.trip_features(common.kept_trips(spark, tables_dir),
                               common.weather(spark, tables_dir), "calendar",
                               keep=("pickup_datetime",))
    complete = F.lit(True)
    for c in feat.REQUIRED:
        complete = complete & F.col(c).isNotNull()
    out = table.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.count(F.when(complete, 1)).alias("n_model_rows"))
    return out.withColumn("share", F.col("n_model_rows") / F.col("n_trips"))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar category value: its training count, frequency index and
    one-hot slot."""
    study = ModelStudy(spark, tables_dir)
    try:
        return feat.index_table(spark, study.index)
    finally:
        study.close()


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19-slot model input of every complete kept trip, with its split and
    label."""
    study = ModelStudy(spark, tables_dir)
    try:
        out = study.assembled.select("id", "split", "features", "label")
        path = session.new_run_dir(spark, "assemble_features") + "/rows"
        return _written(spark, out, path)
    finally:
        study.close()


def feature_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty model rows by id (then label, then split)."""
    study = ModelStudy(spark, tables_dir)
    try:
        top = (study.assembled.select("id", "split", "features", "label")
               .orderBy("id", "label", "split").limit(20))
        top = _materialise(top)
    finally:
        study.close()
    w = Window.orderBy("id", "label", "split")
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "id", "split", "features", "label")


def fit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of duration on the 19 slots."""
    study = ModelStudy(spark, tables_dir)
    try:
        model = study.fit_linear()
    finally:
        study.close()
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def predict_duration_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares predictions for every held-out trip; all rows written."""
    study = ModelStudy(spark, tables_dir)
    try:
        pred = study.linear_predictions(study.fit_linear())
        path = session.new_run_dir(spark, "predict_duration_linear") + "/rows"
        out = _written(spark, pred, path)
    finally:
        study.close()
    return out.select(*PRED)


def predict_duration_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest predictions (50 trees, depth 10, seed 1234) for every held-out
    trip; all rows written."""
    study = ModelStudy(spark, tables_dir)
    try:
        pred = study.forest_predictions(study.fit_forest())
        path = session.new_run_dir(spark, "predict_duration_forest") + "/rows"
        out = _written(spark, pred, path)
    finally:
        study.close()
    return out.select(*PRED)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19 slots ranked by their importance in the duration forest."""
    study = ModelStudy(spark, tables_dir)
    try:
        model = study.fit_forest()
        return models.importance_table(spark, model, study.names())
    finally:
        study.close()


def _metrics(pred: DataFrame) -> DataFrame:
    return _materialise(models.regression_metrics(pred))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R squared of both models on the same held-out
    trips."""
    study = ModelStudy(spark, tables_dir)
    try:
        lin = _metrics(study.linear_predictions(study.fit_linear()))
        forest = _metrics(study.forest_predictions(study.fit_forest()))
    finally:
        study.close()
    return (lin.select(F.lit("linear").alias("model"), "metric", "value")
            .unionByName(forest.select(F.lit("forest").alias("model"), "metric", "value")))


def linear_with_log_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares on the 19 slots plus log distance as a numeric slot."""
    study = ModelStudy(spark, tables_dir, extra=("log_great_circle",))
    try:
        return _metrics(study.linear_predictions(study.fit_linear()))
    finally:
        study.close()


def residuals_by_part_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares error on held-out trips per part of day."""
    study = ModelStudy(spark, tables_dir)
    try:
        pred = study.linear_predictions(study.fit_linear())
        e = F.col("prediction") - F.col("actual")
        return _materialise(pred.groupBy("part_of_day").agg(
            F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(e)).alias("mae"),
            F.avg(e).alias("mean_error")))
    finally:
        study.close()


def forest_by_zone_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the duration forest per unordered pair of saved
    k = 3 zones (pickup and drop-off labelled by the nearest saved centre):
    rows, mean absolute error and mean signed error, to show where the model
    is weakest.  The coordinates are read from the model slots 1-4."""
    from tripflow.functions import geo
    from tripflow.operators import zones
    from tripflow.sources import tables
    centres = zones.model_centres(tables.zone_centroids(spark, tables_dir), 3)
    study = ModelStudy(spark, tables_dir)
    try:
        pred = study.forest_predictions(study.fit_forest())
        f = F.col("features")
        labelled = pred.select(
            "actual", "prediction",
            geo.nearest_centre(f[1], f[2], centres).alias("pickup_cluster"),
            geo.nearest_centre(f[3], f[4], centres).alias("dropoff_cluster"))
        e = F.col("prediction") - F.col("actual")
        return _materialise(labelled.groupBy(
            F.least("pickup_cluster", "dropoff_cluster").alias("cluster_a"),
            F.greatest("pickup_cluster", "dropoff_cluster").alias("cluster_b"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(e)).alias("mae"),
                 F.avg(e).alias("mean_error")))
    finally:
        study.close()


def _report(spark, study, model_name, pred, out_dir) -> DataFrame:
    written = _written(spark, pred.select("id", "features", "actual", "prediction"),
                       f"{out_dir}/predictions")
    metrics = _metrics(written)
    sinks.write_report(metrics, f"{out_dir}/metrics", F.concat_ws(" ", F.lit(model_name),
                                                                  F.upper("metric")),
                       "value", order_by=["metric"])
    return metrics


def linear_duration_report(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Least squares on training trips; held-out metrics, with every test
    row's slots, actual duration and prediction written out."""
    out_dir = out_dir or session.new_run_dir(spark, "linear_duration_report")
    study = ModelStudy(spark, tables_dir)
    try:
        pred = study.linear_predictions(study.fit_linear())
        return _report(spark, study, "Linear Regression", pred, out_dir)
    finally:
        study.close()


def forest_duration_report(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Regression forest (50 trees, depth 10) on the same slots and split;
    held-out metrics and every prediction written out."""
    out_dir = out_dir or session.new_run_dir(spark, "forest_duration_report")
    study = ModelStudy(spark, tables_dir)
    try:
        pred = study.forest_predictions(study.fit_forest())
        return _report(spark, study, "Random Forest", pred, out_dir)
    finally:
        study.close()


def legacy_linear_report(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The legacy least-squares model: day-of-month calendar,
    category index over all rows, train before day 24 of the month."""
    out_dir = out_dir or session.new_run_dir(spark, "legacy_linear_report")
    study = ModelStudy(spark, tables_dir, mode="legacy")
    try:
        pred = study.linear_predictions(study.fit_linear())
        return _report(spark, study, "Linear Regression", pred, out_dir)
    finally:
        study.close()


def _rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def daily_retrain_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What nightly retraining would gain: per held-out pickup date, the error of
    least squares fitted once on the training rows, and of the same fit on all
    rows of earlier dates."""
    study = ModelStudy(spark, tables_dir)
    try:
        rows = study.assembled.withColumn("pickup_date", F.to_date("pickup_datetime"))
        fitted = models.fit_ols_before(rows, study.n_slots, "pickup_date")
        days = sorted(d for d in fitted if d >= date.fromisoformat(config.SPLIT_DATE))
        # The rows before the first held-out date are the training rows.
        per_day = spark.createDataFrame(
            [(d, [m.intercept, *m.coefficients]) for d, m in fitted.items() if d in days],
            "pickup_date date, model array<double>")
        f, again = F.col("features"), F.col("model")
        retrained = again[0]
        for i in range(study.n_slots):
            retrained = retrained + f[i] * again[i + 1]
        once = fitted[days[0]].predict() if days else F.lit(None).cast("double")
        # One row per date.
        scored = rows.filter(F.col("split") == "test").join(F.broadcast(per_day), "pickup_date")
        return _materialise(scored.groupBy("pickup_date").agg(
            F.count(F.lit(1)).alias("n_rows"), _rmse(once - F.col("label")).alias("rmse_once"),
            _rmse(retrained - F.col("label")).alias("rmse_retrained")))
    finally:
        study.close()


def tune_duration_forest(spark: SparkSession, tables_dir: str, trees: Sequence[int] = (25, 50, 100),
                         depths: Sequence[int] = (5, 10), out_dir: str | None = None) -> DataFrame:
    """Choose the duration forest's size by its error on the last week of the
    training rows.  The chosen size is trained anew on all training rows and saved
    to ``model``; the saved model, loaded again, gives the test error."""
    out_dir = out_dir or session.new_run_dir(spark, "tune_duration_forest")
    study = ModelStudy(spark, tables_dir)
    error = _rmse(F.col("prediction") - F.col("label"))
    try:
        held_back = F.to_date("pickup_datetime") >= F.lit(config.VALIDATION_DATE).cast("date")
        validation = study.train().filter(held_back)
        # All sizes are fitted on the same rows, dealt and sorted once.
        fitting = study.in_fit_order(study.train().filter(~held_back)).select(
            "features", "label").persist(StorageLevel.DISK_ONLY)
        tried = []
        try:
            for n in trees:
                for depth in depths:
                    forest = models.fit_forest(fitting, num_trees=n, max_depth=depth)
                    count, rmse = models.predict_forest(forest, validation).agg(F.count("label"), error).first()
                    tried.append((n, depth, count, rmse))
        finally:
            fitting.unpersist()
        best = min(tried, key=lambda t: (t[3] is None, t[3], t[0], t[1]))
        study.fit_forest(num_trees=best[0], max_depth=best[1]).save(f"{out_dir}/model")
        saved = RandomForestRegressionModel.load(f"{out_dir}/model")
        test_rmse = models.predict_forest(saved, study.test()).agg(error).first()[0]
    finally:
        study.close()
    return spark.createDataFrame(
        [(*t, t is best, test_rmse if t is best else None) for t in tried],
        "num_trees int, max_depth int, n_validation bigint, validation_rmse double, chosen boolean, "
        "test_rmse double")


def duration_intervals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forest's predictions as ranges that hold about nine trips in ten.

    The last week before the held-out rows is kept from training; how far its
    predictions miss gives each part of day the factor by which ranges reach below and
    above.  The share of held-out trips inside their range is written to
    ``coverage``."""
    out_dir = out_dir or session.new_run_dir(spark, "duration_intervals")
    study = ModelStudy(spark, tables_dir)
    held_back = F.to_date("pickup_datetime") >= F.lit(config.VALIDATION_DATE).cast("date")
    try:
        forest = study.fit_forest(study.train().filter(~held_back))
        rows = study.assembled.filter((F.col("split") == "test") | held_back)
        scored = _written(spark, models.predict_forest(forest, rows).select(
            "id", F.when(F.col("split") == "test", "test").otherwise("calibration").alias("role"),
            F.col("part_of_day_").alias("part_of_day"), F.col("label").alias("actual"), "prediction"),
            f"{out_dir}/predictions")
    finally:
        study.close()
    factors = intervals.interval_factors(scored.filter("role = 'calibration'"), "part_of_day")
    out = scored.join(F.broadcast(factors), "part_of_day", "left").select(  # a row per part of day
        "id", "role", "part_of_day", "actual", "prediction", (F.col("prediction") / F.col("factor")).alias("lower"),
        (F.col("prediction") * F.col("factor")).alias("upper"))
    inside = F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")).alias("share_inside")
    sinks.write_table(out.filter("role = 'test'").groupBy("part_of_day").agg(F.count(F.lit(1)).alias("n_trips"), inside),
                      f"{out_dir}/coverage")
    return out


# DuckDB statements stating what the deterministic jobs above return; the
# tests compare each job with its statement.

_FEATURE_BASE = f"""WITH {common.KEPT_TRIPS_SQL}, {common.KEPT_NUMBERED_SQL}, {common.TYPED_WEATHER_SQL},
{common.WEATHER_LOOKUP_SQL}"""


def _feature_select(mode: str) -> str:
    t = "k.pickup_datetime"
    if mode == "calendar":
        dow, wk, rush = f"dayname({t})", common.WEEKEND_SQL, common.RUSH_HOUR_SQL
    else:
        dow, wk, rush = common.LEGACY_WEEKDAY_SQL, common.LEGACY_WEEKEND_SQL, common.LEGACY_RUSH_HOUR_SQL
    return f"""k.id, k.passenger_count, k.pickup_longitude, k.pickup_latitude, k.dropoff_longitude,
       k.dropoff_latitude, k.trip_duration, l.temperature, l.pressure, l.precipitation,
       CAST(day({t}) AS INTEGER) AS day_of_month, {dow.format(t=t)} AS day_of_week,
       {common.PART_OF_DAY_SQL.format(t=t)} AS part_of_day, {wk.format(t=t)} AS weekend_or_weekday,
       {rush.format(t=t)} AS weekday_rush_hour, ln({common.GREAT_CIRCLE_KM_SQL}) AS log_great_circle"""


_FEATURE_FROM = "FROM kept_n k LEFT JOIN lookup l ON l.hour = date_trunc('hour', k.pickup_datetime)"

TRIP_FEATURES_SQL = f"{_FEATURE_BASE} SELECT {_feature_select('calendar')} {_FEATURE_FROM}"

TRIP_FEATURES_LEGACY_SQL = f"{_FEATURE_BASE} SELECT {_feature_select('legacy')} {_FEATURE_FROM}"

# Model rows, their category index over the training rows, and the slots.
_MODEL_CTES = f"""{_FEATURE_BASE},
model_rows AS (
    SELECT k.rn, {_feature_select('calendar')},
           CASE WHEN CAST(k.pickup_datetime AS DATE) < DATE '2025-06-24' THEN 'train' ELSE 'test' END
             AS split
    {_FEATURE_FROM}
    WHERE k.passenger_count IS NOT NULL AND l.temperature IS NOT NULL AND l.pressure IS NOT NULL
      AND l.precipitation IS NOT NULL),
vals AS (SELECT rn, split, 'day_of_week' AS feature, 0 AS f_order, day_of_week AS value FROM model_rows
         UNION ALL SELECT rn, split, 'part_of_day', 1, part_of_day FROM model_rows
         UNION ALL SELECT rn, split, 'weekend_or_weekday', 2, weekend_or_weekday FROM model_rows
         UNION ALL SELECT rn, split, 'weekday_rush_hour', 3, weekday_rush_hour FROM model_rows),
counts AS (SELECT feature, f_order, value, count(*) AS n FROM vals WHERE split = 'train'
           GROUP BY feature, f_order, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS idx,
                  count(*) OVER (PARTITION BY feature) AS nv
           FROM counts),
offsets AS (SELECT feature, coalesce(sum(nv - 1) OVER (ORDER BY f_order ROWS BETWEEN UNBOUNDED PRECEDING
                                                         AND 1 PRECEDING), 0) AS off
            FROM (SELECT DISTINCT feature, f_order, nv FROM ranked) f),
idx AS (SELECT r.feature, r.value, CAST(r.n AS BIGINT) AS n_train, CAST(r.idx AS INTEGER) AS "index",
               CAST(CASE WHEN r.idx < r.nv - 1 THEN 8 + o.off + r.idx END AS INTEGER) AS slot
        FROM ranked r JOIN offsets o USING (feature)),
seen AS (SELECT v.rn FROM vals v JOIN idx i ON i.feature = v.feature AND i.value = v.value
         GROUP BY v.rn HAVING count(*) = 4),
ind AS (SELECT v.rn, list(CASE WHEN v.value = i.value THEN 1.0 ELSE 0.0 END ORDER BY i.slot) AS v
        FROM vals v JOIN idx i ON i.feature = v.feature AND i.slot IS NOT NULL
        WHERE v.rn IN (SELECT rn FROM seen) GROUP BY v.rn),
assembled AS (
    SELECT m.id, m.split,
           list_concat([CAST(m.passenger_count AS DOUBLE), m.pickup_longitude, m.pickup_latitude,
                        m.dropoff_longitude, m.dropoff_latitude, m.temperature, m.pressure,
                        m.precipitation], ind.v) AS features,
           CAST(m.trip_duration AS DOUBLE) AS label
    FROM model_rows m JOIN ind USING (rn))"""

INDEX_CATEGORIES_SQL = f"{_MODEL_CTES} SELECT * FROM idx"

ASSEMBLE_FEATURES_SQL = f"{_MODEL_CTES} SELECT * FROM assembled"

FEATURE_PREVIEW_SQL = f"""{_MODEL_CTES}
SELECT CAST(row_number() OVER (ORDER BY id, label, split) AS INTEGER) AS position, id, split, features, label
FROM assembled ORDER BY id, label, split LIMIT 20"""

MODEL_ROW_COVERAGE_SQL = f"""{_FEATURE_BASE}
SELECT CAST(k.pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(*) FILTER (WHERE k.passenger_count IS NOT NULL AND l.temperature IS NOT NULL
                             AND l.pressure IS NOT NULL AND l.precipitation IS NOT NULL) AS BIGINT)
         AS n_model_rows,
       count(*) FILTER (WHERE k.passenger_count IS NOT NULL AND l.temperature IS NOT NULL
                        AND l.pressure IS NOT NULL AND l.precipitation IS NOT NULL) / count(*)
         AS share
{_FEATURE_FROM}
GROUP BY 1"""
