"""File sources: discourse CSV files and essay folders."""

import csv

from quillspark.sources.discourses import read_discourses
from quillspark.sources.essays import essays_from_files, read_essay_folder, skipped_files
from quillspark.sources.results import write_ordered_csv


def test_discourse_csv_round_trip(spark, tmp_path):
    path = tmp_path / "train.csv"
    # Made-up rows with awkward text: quotes, commas, a newline, outer spaces, 'NA' and '007'.
    path.write_text(
        'essay_id,discourse_text,discourse_id,discourse_type,discourse_effectiveness\n'
        'B,"  a, ""quoted""\nline  ",007,Claim,Adequate\n'
        'A,NA,d2,Lead,Effective\n'
        'B,second,d3,Claim,\n'
        ',orphan,d4,Claim,Adequate\n', encoding="utf-8")
    rows = {r.discourse_id: r for r in read_discourses(spark, str(path)).collect()}
    assert rows["007"].discourse_text == '  a, "quoted"\nline  ' and rows["007"].seq == 0
    assert rows["d3"].seq == 1 and rows["d2"].discourse_text == "NA" and rows["d2"].seq == 0
    assert rows["d3"].discourse_effectiveness is None and rows["d4"].seq is None


def test_essay_folder(spark, tmp_path):
    folder = tmp_path / "my essays%20"
    (folder / "inside.txt").mkdir(parents=True)
    files = {"E1.txt": b"line one\r\nline two\rend", "E 2+v2.txt": "café".encode(), "notes.md": b"not an essay", "_u.txt": b"hidden", ".v.txt": b"dot",
             "x%20y.txt": b"percent", "empty.txt": b"", "z.gz.txt": b"\xff", "#1?.txt": b"\xef\xbb\xbfmark"}
    for name, content in files.items():
        (folder / name).write_bytes(content)
    essays = {r.essay_id: r.essay_text for r in essays_from_files(read_essay_folder(spark, str(folder))).collect()}
    assert essays == {"E1": "line one\nline two\nend", "E 2+v2": "café", "_u": "hidden", ".v": "dot", "x%20y": "percent", "empty": "", "z.gz": "\ufffd",
                      "#1?": "\ufeffmark"}
    assert {r.file_name for r in skipped_files(read_essay_folder(spark, str(folder))).collect()} == {"notes.md", "empty.txt"}
    (tmp_path / "none").mkdir()
    assert read_essay_folder(spark, str(tmp_path / "none")).count() == 0


def test_one_ordered_csv_file(spark, tmp_path):
    # Made-up rows with awkward text.
    rows = [(i, None if i % 7 == 0 else f' "{i}",\r\n\\', i / 3 if i % 5 else None) for i in range(2000)]
    table = spark.createDataFrame(rows, "n int, t string, x double").repartition(9)
    for path in (tmp_path / "r.csv", tmp_path / "r.csv"):  # the second run replaces the first one's file
        write_ordered_csv(table, str(path), ["t", "n", "x"], ["n"])
    with open(path, newline="", encoding="utf-8") as file:
        head, *got = csv.reader(file)
    assert head == ["t", "n", "x"] and got == [[t or "", str(n), "" if x is None else repr(x)] for n, t, x in rows]
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["r.csv"]
