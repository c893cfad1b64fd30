"""Laws the results must obey, checked on the real tables."""

from pyspark.sql import functions as F

from eventide.jobs import assessments, games, stations, trips


def test_morning_plus_afternoon_is_all_trips(spark, odd):
    halves = trips.day_half_counts(spark, odd).first()
    total = trips.trip_overview(spark, odd).first().total_rides
    assert halves.Morning + halves.Afternoon == total


def test_attempt_counts_are_ordered(spark, odd):
    row = assessments.assessment_duplicate_audit(spark, odd).first()
    assert row.complete_distinct_rows <= row.distinct_rows <= row.total_rows


def test_routed_plus_dropped_is_every_message(spark, odd):
    audit = games.event_routing_audit(spark, odd)
    total = spark.read.parquet(f"{odd}/game_messages.parquet").count()
    assert audit.agg(F.sum("messages")).first()[0] == total
    assert audit.count() == 10


def test_histogram_densities_integrate_to_one(spark, odd):
    hist = stations.duration_histogram(spark, odd)
    for row in hist.groupBy("shape").agg(F.sum(F.col("density") * 1.0).alias("area")).collect():
        assert abs(row.area - 1.0) < 1e-9


def test_reverse_pairs_mirror_each_other(spark, odd):
    pairs = {(r.start_station_id, r.end_station_id): (r.forward_rides, r.reverse_rides)
             for r in trips.reverse_route_pairs(spark, odd).collect()}
    for (a, b), (fwd, rev) in pairs.items():
        assert pairs[(b, a)] == (rev, fwd)


def test_region_station_counts_sum_to_placed_trips(spark, odd):
    per_station = stations.station_trips_per_region(spark, odd).agg(F.sum("num_trips")).first()[0]
    per_region = stations.top_regions(spark, odd, k=100).agg(F.sum("num_rides")).first()[0]
    assert per_station == per_region


def test_landed_counts_sum_to_routed_messages(spark, odd):
    landed = games.landed_event_counts(spark, odd)
    audit = {r.outcome: r.messages for r in games.event_routing_audit(spark, odd).collect()}
    assert {r.table_name: r.row_count for r in landed.collect()} == {
        t: audit[t] for t in ("sword_purchases", "knife_purchases", "guilds_joined", "sword_sold", "knife_sold",
                              "guild_left")}


def test_trips_with_regions_keeps_every_trip(spark, odd):
    landed = stations.trips_with_regions(spark, odd)
    distinct = spark.read.parquet(f"{odd}/trips.parquet").select("trip_id").distinct().count()
    assert landed.count() == distinct


def test_landing_refuses_to_overwrite(spark, odd, tmp_path):
    import pytest
    root = str(tmp_path / "assess")
    assessments.land_assessments(spark, odd, root=root)
    with pytest.raises(Exception):
        assessments.land_assessments(spark, odd, root=root)
    again = assessments.land_assessments(spark, odd, root=root, overwrite=True)
    assert again.count() > 0
