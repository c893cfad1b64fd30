import pyarrow.parquet as pq

from eventide.jobs import stations as jobs


def _unique_minutes(tables_dir):
    seen = {}
    for r in pq.read_table(f"{tables_dir}/trips.parquet",
                           columns=["trip_id", "duration_sec", "start_station_id", "end_station_id"]).to_pylist():
        seen[r["trip_id"]] = r
    shapes = {"one_way": [], "round_trip": []}
    for r in seen.values():
        s, e = r["start_station_id"], r["end_station_id"]
        if s is not None and e is not None:
            shapes["one_way" if s != e else "round_trip"].append(r["duration_sec"] / 60)
    return shapes


def test_approx_percentiles_are_near_their_rank(spark, sf001):
    shapes = _unique_minutes(sf001)
    for r in jobs.approx_duration_percentiles(spark, sf001).collect():
        values = shapes[r.shape]
        n = len(values)
        below = sum(v < r.minutes for v in values) / n
        at_or_below = sum(v <= r.minutes for v in values) / n
        assert r.minutes in values
        assert below <= r.p + 0.01 and at_or_below >= r.p - 0.01


def test_route_matrix_counts_every_route(spark, sf001):
    seen = {}
    for r in pq.read_table(f"{sf001}/trips.parquet",
                           columns=["trip_id", "start_station_id", "end_station_id"]).to_pylist():
        seen[r["trip_id"]] = r
    want = {}
    for r in seen.values():
        if r["start_station_id"] is not None and r["end_station_id"] is not None:
            key = (r["start_station_id"], str(r["end_station_id"]))
            want[key] = want.get(key, 0) + 1
    got = {}
    for row in jobs.route_matrix(spark, sf001).collect():
        d = row.asDict()
        origin = d.pop("s_st")
        for dest, n in d.items():
            if n is not None:
                got[(origin, dest)] = n
    assert got == want
