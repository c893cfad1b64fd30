"""Distributions behind the trip and availability plots, as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import rounded_mean_of
from eventide.functions.time import hour_of
from eventide.operators.profiling import box_summary, density_curve, histogram
from eventide.plans.status import unique_readings
from eventide.plans.trips import ONE_WAY, is_route, route_counts, trip_shape, unique_trips

# Plot cuts, in minutes: longer trips are treated as outliers in the plots.
ONE_WAY_CUT = 100
ROUND_TRIP_CUT = 800
GRID_POINTS = 201
PERCENTILES = (0.25, 0.5, 0.75, 0.95)
# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size
PERCENTILE_ACCURACY = 10_000


def shaped_minutes(trips: DataFrame) -> DataFrame:
    """Unique trips with their shape (one_way / round_trip) and length in minutes."""
    t = unique_trips(trips, "start_station_id", "end_station_id", "duration_sec")
    return (t.select(trip_shape().alias("shape"), (F.col("duration_sec") / F.lit(60.0)).alias("minutes"))
            .filter(F.col("shape").isNotNull()))


def _cut() -> F.Column:
    return F.when(F.col("shape") == ONE_WAY, F.lit(float(ONE_WAY_CUT))).otherwise(F.lit(float(ROUND_TRIP_CUT)))


def duration_histogram(trips: DataFrame, width: float = 1.0) -> DataFrame:
    kept = shaped_minutes(trips).filter(F.col("minutes") < _cut())
    return histogram(kept, "shape", F.col("minutes"), width)


def duration_density(trips: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    kept = shaped_minutes(trips).filter(F.col("minutes") < _cut())
    return density_curve(kept, "shape", F.col("minutes"), _cut(), points)


def approx_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Approximate quartiles and 95th percentile of minutes per shape, outliers included."""
    ps = F.array(*[F.lit(p) for p in PERCENTILES])
    q = (shaped_minutes(trips).groupBy("shape")
         .agg(F.percentile_approx("minutes", ps, PERCENTILE_ACCURACY).alias("q")))
    return q.select("shape", F.posexplode("q").alias("i", "minutes")).select(
        "shape", ps[F.col("i")].alias("p"), "minutes")


def availability_box_summary(status: DataFrame) -> DataFrame:
    """Box-plot numbers per station over its 24 hourly mean bikes and docks."""
    hourly = (unique_readings(status, "bikes_available", "docks_available")
              .groupBy("station_id", hour_of("time").alias("hr"))
              .agg(rounded_mean_of("bikes_available").alias("bikes"),
                   rounded_mean_of("docks_available").alias("docks")))
    long = (hourly.unpivot(["station_id", "hr"], ["bikes", "docks"], "measure", "value")
            .filter(F.col("value").isNotNull()))
    return box_summary(long, ["measure", "station_id"], "value")


def route_matrix(trips: DataFrame) -> DataFrame:
    """Origin (s_st) by destination ride counts, one column per destination; unseen routes are null.

    The destinations are listed first, one small row per station, so that the
    columns are known. The matrix is then pivoted from one count per route.
    """
    destinations = trips.filter(is_route()).select("end_station_id").distinct().orderBy("end_station_id").collect()
    return (route_counts(trips).groupBy("s_st").pivot("e_st", [r.end_station_id for r in destinations])
            .agg(F.first("num_rides")))
