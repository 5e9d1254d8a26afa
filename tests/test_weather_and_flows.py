import datetime as dt

from tests.rows import trip, trips_df, weather_raw
from tripflow.operators import profiles, raw_lines, weather as wx, zones


def test_read_weather_types_station_text(spark):
    raw = weather_raw(spark, [
        (1, "6/4/2025 8:00", "21.5", "1017.1", "T"),
        (2, "6/4/2025 9:00", "-9999", " 1016.0 ", "N/A"),
        (3, "6/10/2025 0:00", "", "abc", ""),
        (4, "6/10/2025 1:00", "+3", "1e3", "0.4"),
    ])
    got = {r.obs_seq: r for r in wx.read_weather(raw).collect()}
    assert got[1].hour == dt.datetime(2025, 6, 4, 8) and got[1].precipitation == 0.0
    assert got[2].temperature is None and got[2].pressure == 1016.0 and got[2].precipitation is None
    assert got[3].hour == dt.datetime(2025, 6, 10, 0) and got[3].pressure is None
    assert got[4].temperature == 3.0 and got[4].pressure is None and got[4].precipitation == 0.4
    bad = {(r.obs_seq, r.field) for r in wx.weather_bad_values(raw).collect()}
    assert bad == {(2, "temperature"), (2, "precipitation"), (3, "temperature"), (3, "pressure"),
                   (3, "precipitation"), (4, "pressure")}


def test_first_observation_wins_and_missing_hour_gives_nulls(spark):
    # Two reports for 8:00 (the later one 50 degrees warmer), none for 9:00.
    raw = weather_raw(spark, [(20, "6/4/2025 8:00", "71.0", "1000", "0"),
                              (10, "6/4/2025 8:00", "21.0", "1000", "0")])
    trips = trips_df(spark, [trip(id="a"), trip(id="b", pickup_datetime=dt.datetime(2025, 6, 4, 9, 5))])
    w = wx.read_weather(raw)
    attached = {r.id: r for r in wx.attach_weather(trips, w).collect()}
    assert attached["a"].temperature == 21.0 and attached["a"].obs_seq == 10
    assert attached["b"].obs_seq is None and attached["b"].temperature is None
    joined = wx.left_join_weather(trips, w).collect()
    assert sorted(r.id for r in joined) == ["a", "a", "b"]


def test_undirected_flows_fold_directions_and_zero_fill(spark):
    labelled = spark.createDataFrame([(0, 1)] * 2 + [(1, 0)] * 3 + [(0, 0)] * 4,
                                     "pickup_cluster int, dropoff_cluster int")
    centres = [(0, 0.0, 0.0), (1, 1.0, 0.0), (2, 2.0, 0.0)]
    got = {(r.cluster_a, r.cluster_b): r.trips for r in zones.undirected_flows(labelled, centres).collect()}
    assert got == {(0, 0): 4, (0, 1): 5, (0, 2): 0, (1, 1): 0, (1, 2): 0, (2, 2): 0}
    ordered = zones.cluster_flows(labelled, centres).collect()
    assert len(ordered) == 9 and sum(r.trips for r in ordered) == 9


def test_histogram_puts_maximum_in_last_bin_and_counts_empty_bins(spark):
    import math
    durations = [180, 200, 250, 21600]
    trips = trips_df(spark, [trip(id=str(d), trip_duration=d) for d in durations])
    hist = profiles.log_duration_histogram(trips, 30).orderBy("bin").collect()
    assert len(hist) == 30 and sum(r.n_trips for r in hist) == 4
    assert hist[-1].n_trips == 1 and hist[0].n_trips >= 1
    assert abs(hist[0].lower - math.log(180)) < 1e-12 and abs(hist[-1].upper - math.log(21600)) < 1e-9
    import numpy as np
    ref, _ = np.histogram(np.log(durations), bins=30)
    assert [r.n_trips for r in hist] == list(ref)


def test_split_raw_lines_drops_every_copy_of_the_first_line(spark):
    # Made-up lines for the test.
    lines = spark.createDataFrame([
        (1, "f.csv", 1, "h1,h2"), (2, "f.csv", 2, "a,b"), (3, "f.csv", 3, "h1,h2"),
        (4, "f.csv", 4, "h1,h2\r"), (5, "f.csv", 5, ""), (6, "g.csv", 1, "x"), (7, "g.csv", 2, "a,,")],
        "line_id bigint, file_name string, line_no bigint, value string")
    got = {r.line_id: (r.n_fields, r.fields) for r in raw_lines.split_raw_lines(lines).collect()}
    assert got == {2: (2, ["a", "b"]), 4: (2, ["h1", "h2\r"]), 5: (1, [""]), 7: (3, ["a", "", ""])}


def test_classify_lines(spark):
    header = raw_lines.HEADER
    good = "id1,1,2025-06-04 08:15:00,2025-06-04 08:30:00,1,-73.99,40.72,-73.95,40.79,N,900"
    # Made-up lines for the test, with the usual faults of a raw feed.
    rows = [
        (1, "\ufeff" + header + "\r"), (2, good + "\r"), (3, ""), (4, "\r"),
        (5, '"id2, resent",2,2025-06-04 08:15:00,,1,-73.99,40.72,-73.95,40.79,N, 645 '),
        (6, good.replace(",900", ",645e0")), (7, good.replace("2025-06-04 08:15:00", "6/4/2025 8:15")),
        (8, good + ",x,y"), (9, "id3,1,202"), (10, good.replace(",900", ",-1")),
        (11, good.replace(",900", ",NaN")), (12, good.replace(",1,-73.99", ",,-73.99")),
    ]
    lines = spark.createDataFrame([(i, "f.csv", i, v) for i, v in rows],
                                  "line_id bigint, file_name string, line_no bigint, value string")
    judged = {r.line_id: r for r in raw_lines.classify_lines(lines).collect()}
    kinds = {i: (r.kind, r.reason) for i, r in judged.items()}
    assert kinds == {
        1: ("header", None), 2: ("parsed", None), 3: ("blank", None), 4: ("blank", None),
        5: ("parsed", None), 6: ("quarantined", "bad_value"), 7: ("quarantined", "bad_value"),
        8: ("quarantined", "field_count"), 9: ("quarantined", "field_count"),
        10: ("parsed", None), 11: ("quarantined", "bad_value"), 12: ("parsed", None)}
    assert judged[5].id == "id2, resent" and judged[5].trip_duration == 645
    assert judged[5].dropoff_datetime is None
    assert judged[10].trip_duration == -1 and judged[12].passenger_count is None
    assert judged[2].pickup_datetime == dt.datetime(2025, 6, 4, 8, 15)
