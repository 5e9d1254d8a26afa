"""Tables kept current from deliveries: profiles, latest versions and corrections, with
trips made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import compare
from tests.rows import trip, trips_df
from tests.test_streaming import feed, land
from tripflow.operators import clean, profiles, versions
from tripflow.plans import common, kept_profiles, streams
from tripflow.schemas import TRIP_COLUMNS
from tripflow.streaming import jobs, snapshots


def same(a, b):
    assert compare(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()]) is None


def test_profiles_equal_a_recount_after_every_delivery(spark, scratch):
    at = lambda d, h=8: dt.datetime(2025, 6, d, h)
    first = [trip(id=f"t{i}", pickup_datetime=at(2 + i % 3, i), trip_duration=300 + i) for i in range(12)]
    second = [trip(id="t0", pickup_datetime=at(9), trip_duration=900, uploaded_at=at(5)),  # to another date
              trip(id="t1", trip_duration=1, uploaded_at=at(5)),  # no longer plausible
              trip(id="new", pickup_datetime=at(5), uploaded_at=at(5)), first[3], first[3]]
    third = [trip(id="t1", pickup_datetime=at(3, 9), trip_duration=700, uploaded_at=at(6))]
    seen = []
    # The second delivery comes again after the third, and an older version last.
    for delivery in (first, second, third, second, [trip(id="t0", trip_duration=555)]):
        seen += delivery
        kept_profiles.apply_delivery(spark, scratch, trips_df(spark, delivery))
        current = clean.clean_trips(versions.latest_versions(trips_df(spark, seen)))
        same(kept_profiles.read_profiles(spark, scratch), profiles.duration_profiles(current))
    # Each delivery stores only the versions that it brings.
    stored = spark.read.schema(kept_profiles.STORED).parquet(f"{scratch}/versions")
    assert [r["count"] for r in stored.groupBy("v").count().orderBy("v").collect()] == [12, 3, 1]


def test_a_delivery_reads_only_its_own_upload_date(spark, scratch):
    at = [dt.datetime(2025, 6, d, h) for d, h in ((3, 0), (1, 23), (2, 5), (2, 9))]
    feed = trips_df(spark, [trip(id=f"t{i}", uploaded_at=t) for i, t in enumerate(at)])
    deliveries = list(common.deliveries(feed, scratch))
    assert [sorted(r.id for r in d.collect()) for d in deliveries] == [["t1"], ["t2", "t3"], ["t0"]]
    assert all("PartitionFilters: [isnotnull(upload_date" in d._jdf.queryExecution().toString() for d in deliveries)


def test_an_upsert_rewrites_only_the_bucket_of_its_id(spark, scratch):
    rows = [trip(id=f"t{i}") for i in range(200)]
    snapshots.merge_into_latest(spark, scratch, trips_df(spark, rows))
    before = snapshots.bucket_folders(spark, scratch)
    change = trip(id="t7", trip_duration=777, uploaded_at=dt.datetime(2025, 6, 9))
    merged = snapshots.merge_into_latest(spark, scratch, trips_df(spark, [change]))
    after = snapshots.bucket_folders(spark, scratch)
    assert len(before) == snapshots.MIN_BUCKETS and len([b for b in after if after[b] != before[b]]) == 1
    assert sorted(map(tuple, merged.select(*TRIP_COLUMNS).collect())) == sorted(rows[:7] + [change] + rows[8:])
    # Nothing new: the same rows, and an empty delivery is no change either.
    snapshots.merge_into_latest(spark, scratch, trips_df(spark, []))
    assert snapshots.read_latest(spark, scratch).count() == 200


def test_corrections_over_batches_and_a_restart(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    at = lambda day, hour=9: dt.datetime(2025, 7, 20 + day, hour)
    extra = [trip(id="x", uploaded_at=at(0), trip_duration=200), trip(id="x", uploaded_at=at(2), trip_duration=None),
             trip(id="x", uploaded_at=at(1), trip_duration=1), trip(id="x", uploaded_at=at(4, 10)),
             trip(id="x", uploaded_at=at(5)), trip(id="x", uploaded_at=at(5))]
    trips = common.trips(spark, tables_dir).unionByName(trips_df(spark, extra))
    landing, paths = os.path.join(scratch, "landing"), jobs.Paths(os.path.join(scratch, "out"))
    for start, stop in ((0, 3), (3, 5), (5, 5)):
        land(spark, trips, landing, 5, start, stop)
        jobs.process(jobs.run_corrections(feed(spark, landing), feed(spark, landing), paths))
    got = jobs.read_corrections(spark, paths)
    mine = sorted((r.replaced_at, r.corrected_at, r.duration_after, r.outcome_after)
                  for r in got.filter("id = 'x'").collect())
    assert mine == [(at(0), at(1), 1, "duration"), (at(1), at(2), None, "duration"), (at(4, 10), at(5), 600, "kept")]
    same(got.filter("id != 'x'"), streams.stream_corrections(spark, tables_dir))


def test_versions_that_nothing_can_correct_any_more_are_forgotten(spark, scratch):
    at = lambda day, hour=9: dt.datetime(2025, 6, day, hour)
    uploads = [[trip(id="a", uploaded_at=at(1)), trip(id="b", uploaded_at=at(5))],
               [trip(id="b", uploaded_at=at(5)), trip(id="b", uploaded_at=at(6)), trip(id="c", uploaded_at=at(7, 12))]]
    landing, paths = os.path.join(scratch, "landing"), jobs.Paths(os.path.join(scratch, "out"))
    left = []
    for i, rows in enumerate(uploads):
        trips_df(spark, rows).coalesce(1).write.parquet(f"{landing}/part={i}")
        jobs.process(jobs.run_corrections(feed(spark, landing), None, paths))
        left.append(sorted((r.id, r.uploaded_at) for r in snapshots.read_latest(spark, paths.table("recent")).collect()))
    assert left == [[("b", at(5))], [("b", at(6)), ("c", at(7, 12))]]
    assert [(r.id, r.replaced_at, r.corrected_at) for r in jobs.read_corrections(spark, paths).collect()] == [
        ("b", at(5), at(6))]


def test_the_batch_profile_is_the_same_from_hours(spark, data_dir):
    kept = common.kept_trips(spark, f"{data_dir}/odd")
    per_day = profiles.duration_profiles(kept).filter("profile = 'date'").agg(F.sum("n_trips")).first()[0]
    assert per_day == kept.count()
