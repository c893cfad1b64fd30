"""The demand forecast against means computed in DuckDB, which use no later day."""
import pytest

from eventide.jobs import trips
from eventide.plans.forecast import fit_moves
from tests.oracle import duck

# The plain forecast: the mean of all earlier weekdays or weekend days.
PLAIN_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
days AS (SELECT DISTINCT start_date::DATE AS day, dayofweek(start_date) IN (0, 6) AS weekend FROM t),
held AS (SELECT * FROM days ORDER BY day DESC LIMIT 28),
past AS (SELECT * FROM days WHERE day < (SELECT min(day) FROM held)),
n AS (SELECT start_station_id AS station_id, start_date::DATE AS day, hour(start_date) AS hr, dayofweek(start_date) IN (0, 6) AS weekend,
             count(*) AS n FROM t GROUP BY ALL),
kinds AS (SELECT weekend, count(*) AS n_days FROM past GROUP BY weekend),
means AS (SELECT station_id, hr, weekend, sum(n) / any_value(n_days) AS mean
          FROM n JOIN kinds USING (weekend) WHERE day IN (SELECT day FROM past) GROUP BY station_id, hr, weekend),
rows AS (SELECT station_id, day, hr, weekend FROM held, (SELECT DISTINCT station_id FROM n WHERE day IN (SELECT day FROM past)),
                (SELECT unnest(range(24)) AS hr))
SELECT station_id, day, hr, coalesce(n, 0) AS actual, coalesce(mean, 0) AS plain
FROM rows LEFT JOIN n USING (station_id, day, hr) LEFT JOIN means ON (means.station_id, means.hr, means.weekend) = (rows.station_id, rows.hr, rows.weekend)"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_beats_the_plain_mean(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    plain = {row[:3]: row[3:] for row in duck(tables_dir).execute(PLAIN_SQL).fetchall()}
    got = {(r.station_id, r.day, r.hr): (r.actual, r.predicted)
           for r in trips.station_demand_forecast(spark, tables_dir, str(tmp_path / "run")).collect()}
    assert got.keys() == plain.keys() and len(got) > 10_000
    assert all(got[key][0] == actual and got[key][1] >= 0 for key, (actual, _) in plain.items())
    error = lambda rows: sum((actual - predicted) ** 2 for actual, predicted in rows.values())
    assert error(got) <= 1.02 * error(plain)
    ahead = spark.read.parquet(str(tmp_path / "run/next_days"))
    days = sorted(r.day for r in ahead.select("day").distinct().collect())
    assert len(days) == 7 and (days[0] - max(key[1] for key in got)).days == 1
    assert ahead.filter("predicted < 0 or predicted is null").count() == 0


def test_follows_a_new_level_and_days_of_the_week(spark):
    """Made-up counts: twice as many departures in the last 70 days, and none on Mondays."""
    counts = spark.range(300).selectExpr(
        "1L station_id", "date_add(date'2022-01-01', cast(id as int)) day", "8 hr", "if(id >= 230, 20L, 10L) n").filter("dayofweek(day) != 2")
    days = [r.day for r in spark.range(300).selectExpr("date_add(date'2022-01-01', cast(id as int)) day").collect()]
    recent, same_day = fit_moves(counts, days)
    assert recent > 0.5 and same_day > 0.5
    assert fit_moves(counts, days[:20]) == (0.0, 0.0)
