import json

import pyarrow.parquet as pq
import pytest

from eventide.jobs import assessments as ajobs
from eventide.jobs import games as jobs
from tests.oracle import assert_same, duck_rows, spark_rows

CASES = [
    ("extract_event_type", jobs.extract_event_type, jobs.EXTRACT_EVENT_TYPE_SQL),
    ("filter_event_messages", jobs.filter_event_messages, jobs.FILTER_EVENT_MESSAGES_SQL),
    ("events_for_host", jobs.events_for_host, jobs.EVENTS_FOR_HOST_SQL),
    ("host_event_counts", jobs.host_event_counts, jobs.HOST_EVENT_COUNTS_SQL),
    ("event_routing_audit", jobs.event_routing_audit, jobs.EVENT_ROUTING_AUDIT_SQL),
    ("landed_event_counts", jobs.landed_event_counts, jobs.LANDED_EVENT_COUNTS_SQL),
    ("stream_event_type_counts", jobs.stream_event_type_counts, jobs.STREAM_EVENT_TYPE_COUNTS_SQL),
    ("top_export_json_values", ajobs.top_export_json_values, ajobs.TOP_EXPORT_JSON_VALUES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_game_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_route_game_events_equals_batch_routing(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    landed = jobs.route_game_events(spark, tables_dir)
    sql = jobs.EXTRACT_EVENT_TYPE_SQL.replace("WHERE et = 'purchase_sword'", "WHERE tbl IS NOT NULL").replace(
        "AS event_type FROM r", "AS event_type, tbl FROM r")
    want = duck_rows(tables_dir, sql.replace("et AS event_type", "et AS event_type, tbl AS table_name")
                     .replace(", tbl FROM r", " FROM r"))
    got = spark_rows(landed.select("raw_event", "timestamp", "accept", "host", "user_agent", "event_type",
                                   "table_name"))
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_hosts_within_two_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    estimate = jobs.approx_distinct_hosts(spark, tables_dir).first()["hosts_estimate"]
    exact = duck_rows(tables_dir, jobs._PARSED + " SELECT count(DISTINCT h) FROM r")[0][0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_register_event_tables_describes_six_tables(spark, sf0001):
    rows = spark_rows(jobs.register_event_tables(spark, sf0001))
    tables = {r[0] for r in rows}
    assert len(tables) == 6
    for t in tables:
        cols = {(r[1], r[2]) for r in rows if r[0] == t}
        assert cols == {(c, "string") for c in ("raw_event", "timestamp", "accept", "host", "user_agent",
                                                "event_type")}


def _route_key(path):
    return path.split("?", 1)[0]


def _brute_force_events(tables_dir):
    """Plain-Python statement of the request-to-event rules, for comparison."""
    routes = {"/": ("default", None), "/purchase_a_sword": ("purchase_sword", "very good sword"),
              "/purchase_a_knife": ("purchase_knife", "very sharp knife"),
              "/join_a_guild": ("join_guild", "very nice group"), "/sell_a_sword": ("sell_sword", "goodbye sword"),
              "/sell_a_knife": ("sell_knife", "goodbye knife"), "/leave_a_guild": ("leave_guild", "goodbye guild")}
    out = []
    for r in pq.read_table(f"{tables_dir}/web_requests.parquet").to_pylist():
        if r["method"] not in ("GET", "HEAD") or _route_key(r["path"]) not in routes:
            continue
        et, desc = routes[_route_key(r["path"])]
        payload = {"event_type": et}
        if desc is not None:
            payload["description"] = desc
        for h in r["headers"]:
            if h["name"] is None:
                continue
            name = "-".join(p[:1].upper() + p[1:].lower() for p in h["name"].replace("_", "-").split("-"))
            payload.pop(name, None)
            payload[name] = h["value"]
        out.append((r["request_id"], et, desc, payload.get("Host"), json.dumps(payload, sort_keys=True)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", [jobs.requests_to_events, jobs.stream_requests_to_events])
def test_request_events_match_brute_force(spark, request, folder, job):
    tables_dir = request.getfixturevalue(folder)
    got = sorted(((r.request_id, r.event_type, r.description, r.host,
                   json.dumps(json.loads(r.payload), sort_keys=True))
                  for r in job(spark, tables_dir).collect()), key=repr)
    assert got == _brute_force_events(tables_dir)


def _brute_force_elements(tables_dir):
    out = []
    for r in pq.read_table(f"{tables_dir}/attempt_exports.parquet").to_pylist():
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, list):
            out.extend((r["export_id"], i, json.dumps(e, sort_keys=True)) for i, e in enumerate(doc))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_elements_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = sorted(((r.export_id, r.position, json.dumps(json.loads(r.value), sort_keys=True))
                  for r in ajobs.publish_attempt_exports(spark, tables_dir).collect()), key=repr)
    assert got == _brute_force_elements(tables_dir)


def _brute_force_explode(tables_dir, depth):
    out = []
    for r in pq.read_table(f"{tables_dir}/assessment_messages.parquet").to_pylist():
        if r["value"] is None:
            continue
        try:
            doc = json.loads(r["value"].decode("utf-8"))
        except ValueError:
            continue
        level = [("", doc)]
        for _ in range(depth):
            nxt = []
            for path, v in level:
                items = v.items() if isinstance(v, dict) else enumerate(v) if isinstance(v, list) else []
                for key, child in items:
                    nxt.append((f"{path}.{key}" if path else str(key), child))
            level = nxt
        out.extend((r["partition"], r["offset"], p, json.dumps(v, sort_keys=True)) for p, v in level)
    return sorted(out, key=repr)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_explode_json_matches_brute_force(spark, sf0001, depth):
    got = sorted(((r.partition, r.offset, r.path, json.dumps(json.loads(r.value), sort_keys=True))
                  for r in ajobs.explode_assessment_json(spark, sf0001, depth).collect()), key=repr)
    assert got == _brute_force_explode(sf0001, depth)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_replayed_request_log_matches_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    tables = {"/purchase_a_sword": ("purchase_sword", "sword_purchases"), "/purchase_a_knife": ("purchase_knife", "knife_purchases"),
              "/join_a_guild": ("join_guild", "guilds_joined"), "/sell_a_sword": ("sell_sword", "sword_sold"),
              "/sell_a_knife": ("sell_knife", "knife_sold"), "/leave_a_guild": ("leave_guild", "guild_left")}
    expected = []
    for r in pq.read_table(f"{tables_dir}/web_requests.parquet").to_pylist():
        route = tables.get((r["path"] or "").split("?")[0])
        if route and r["method"] in ("GET", "HEAD"):
            last = {h["name"].lower().replace("_", "-"): h["value"] for h in r["headers"] or [] if h["name"] is not None}
            expected.append((*route, *map(last.get, ("host", "accept", "user-agent"))))
    rows = jobs.replay_request_log(spark, tables_dir, rows_per_batch=500).collect()
    assert sorted((tuple(r)[2:] for r in rows), key=repr) == sorted(expected, key=repr)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
