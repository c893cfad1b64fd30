"""Schema inference against a plain-Python merge of JSON kinds per field path."""

import json

import pyarrow.parquet as pq
import pytest

from eventide.functions.json import field_types
from eventide.jobs import assessments


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    return "struct" if isinstance(v, dict) else "array"


def _collect(v, path, kinds):
    kinds.setdefault(path, set()).add(_kind(v))
    if isinstance(v, dict):
        for k, child in v.items():
            _collect(child, f"{path}.{k}" if path else k, kinds)
    elif isinstance(v, list):
        for child in v:
            _collect(child, f"{path}[]", kinds)


def _merge(found):
    found = found - {"null"}
    if not found:
        return "string"
    if found <= {"bigint", "double"}:
        return "double" if "double" in found else "bigint"
    return found.pop() if len(found) == 1 else "string"


def brute_force_paths(tables_dir):
    kinds = {}
    for r in pq.read_table(f"{tables_dir}/assessment_messages.parquet", columns=["value"]).to_pylist():
        if r["value"] is None:
            continue
        try:
            doc = json.loads(r["value"].decode("utf-8"))
        except ValueError:
            continue
        if isinstance(doc, dict):
            _collect(doc, "", kinds)
    return named_types(kinds)


def named_types(kinds):
    return {path: _merge(found) for path, found in kinds.items() if path and not path.endswith("[]")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inferred_paths_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r.path: r.data_type for r in assessments.infer_assessment_schema(spark, tables_dir).collect()}
    assert got == brute_force_paths(tables_dir)


def test_fields_below_a_field_of_mixed_kinds(spark):
    """Made-up documents in which one key holds an object, an array and text."""
    docs = ['{"a":{"b":1,"f":1}}', '{"a":"x"}', '{"a":[{"c":[[{"d":true}]]},null]}', '{"a":{"b":1e3},"e":null}', '{"a":{"f":"1"}}',
            '{"cut":', '[{"no":1}]', '{"nan":NaN}', "{'single':1}", None, '{"deep":' + "[" * 200 + "]" * 200 + "}"]
    kinds = {}
    for doc in (docs[:5] + docs[-1:]):
        _collect(json.loads(doc), "", kinds)
    got = {r.path: r.data_type for r in field_types(spark.createDataFrame([(d,) for d in docs], "t string"), "t").collect()}
    assert got == named_types(kinds)
    assert (got["a"], got["a.b"], got["a.f"], got["a[].c[][].d"], got["e"]) == ("string", "double", "string", "boolean", "string")
