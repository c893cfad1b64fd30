import json


def test_json_array_files_split_into_elements(spark, tmp_path):
    from eventide.sources.files import read_json_arrays, rejected_array_files
    # invented export files for the test
    (tmp_path / "a.json").write_text('[{"user_exam_id": "u1", "n": 1},\n {"user_exam_id": "u2", "n": 2.5}]\n')
    (tmp_path / "b.json").write_text("[]")
    (tmp_path / "c.json").write_text('{"user_exam_id": "u3"}')
    (tmp_path / "d.json").write_text('[{"user_exam_id": "u4"}, {"user_ex')
    rows = read_json_arrays(spark, str(tmp_path)).collect()
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.position, json.loads(r.value)["user_exam_id"]) for r in rows)
    assert got == [("a.json", 0, "u1"), ("a.json", 1, "u2")]
    assert json.loads(sorted(rows, key=lambda r: r.position)[1].value)["n"] == 2.5
    rejected = sorted(r.file_name.rsplit("/", 1)[-1] for r in rejected_array_files(spark, str(tmp_path)).collect())
    assert rejected == ["c.json", "d.json"]
