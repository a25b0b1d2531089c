"""One CSV file for each key, written by tasks directly. All rows are made up."""

from quillspark.sources.results import READ_OPTIONS, write_csv_by_key

ROWS = [("A", 0, ' a "quoted", text\r\n'), ("A", 1, ""), ("A", 2, None), ("b-1", 0, "NA"), ("b_2", 0, "007")]


def rows_of(spark, path):
    return sorted(map(tuple, spark.read.schema("seq int, t string, key string").options(**READ_OPTIONS).csv(path).collect()), key=repr)


def test_a_key_gets_one_file_in_each_folder(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "key string, seq int, t string").coalesce(1).sortWithinPartitions("key", "seq")
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    write_csv_by_key(df, "key", {one: ["seq", "t"], two: ["seq"]})
    assert rows_of(spark, one) == sorted(((n, t, k) for k, n, t in ROWS), key=repr)
    assert (tmp_path / "two" / "key=A" / "part-00000.csv").read_text() == "seq\n0\n1\n2\n"
    for folder in (tmp_path / "one", tmp_path / "two"):
        assert sorted(p.name for p in folder.iterdir() if p.is_dir()) == ["key=A", "key=b-1", "key=b_2"]
        assert all([p.name for p in keys.iterdir()] == ["part-00000.csv"] for keys in folder.glob("key=*"))
        assert (folder / "_SUCCESS").exists()


def test_a_key_may_span_tasks_and_a_new_run_replaces_the_last(spark, tmp_path):
    out = str(tmp_path / "out")
    many = spark.createDataFrame([("A", i, f"t{i}") for i in range(500)] + [("gone", 0, "x")], "key string, seq int, t string")
    write_csv_by_key(many.repartitionByRange(4, "key", "seq").sortWithinPartitions("key", "seq"), "key", {out: ["seq", "t"]})
    assert len(list((tmp_path / "out" / "key=A").iterdir())) > 1 and len(rows_of(spark, out)) == 501
    write_csv_by_key(many.where("key = 'A' and seq < 2").coalesce(1), "key", {out: ["seq", "t"]})
    assert rows_of(spark, out) == [(0, "t0", "A"), (1, "t1", "A")]
