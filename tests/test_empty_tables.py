"""Every job runs on empty input tables and returns a result without failing."""

import inspect
import os

import pyarrow.parquet as pq
import pytest

from eventide.jobs import assessments, games, stations, trips
from tests.oracle import TABLES

JOBS = [(m.__name__.rsplit(".", 1)[-1], name, fn) for m in (trips, stations, assessments, games)
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]]

# jobs that aggregate without grouping keys return one row even for empty input
ALWAYS_ONE_ROW = {"trip_overview", "day_half_counts", "mean_duration_by_shape", "status_overview",
                  "assessment_duplicate_audit", "attempt_time_span", "distinct_exam_takers", "approx_distinct_takers",
                  "approx_distinct_hosts"}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory, sf0001):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_job_runs_on_empty_tables(spark, empty_tables, module, name, job):
    rows = job(spark, empty_tables).collect()
    if name in ALWAYS_ONE_ROW:
        assert len(rows) == 1
    elif name in ("trip_quality_audit",):
        assert len(rows) == 7 and all(r.failing == 0 for r in rows)
    elif name in ("event_routing_audit",):
        assert len(rows) == 10 and all(r.messages == 0 for r in rows)
    elif name in ("landed_event_counts",):
        assert len(rows) == 6
    elif name in ("describe_event_columns",):
        assert len(rows) == 6 and all(r["count"] == 0 for r in rows)
    elif name not in ("register_event_tables", "infer_assessment_schema", "exam_attempt_count"):
        assert rows == [] or name == "route_matrix"
