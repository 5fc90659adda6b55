"""CSV deliveries and CSV publication, against Python's csv module and on made-up lines."""

import csv
import os
import random
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starweave.sources.csv_lines import read_extract_lines, validate_lines
from starweave.sources.extract import EXTRACT_COLUMNS

BOM = "\ufeff"


def brute_force_records(path):
    files = defaultdict(list)
    for r in pq.read_table(path).to_pylist():
        files[r["file_name"]].append((r["line_number"], r["line"]))
    out = []
    for name, lines in files.items():
        lines.sort()
        header_line = lines[0][1].lstrip(BOM)
        header = next(csv.reader([header_line]))
        for number, line in lines[1:]:
            if line.strip() == "" or line.lstrip(BOM) == header_line:
                continue
            values = next(csv.reader([line]))
            rec = {}
            for i, h in enumerate(header):
                if h in EXTRACT_COLUMNS and h not in rec:
                    rec[h] = values[i] if i < len(values) and values[i] != "" else None
            out.append((name, number) + tuple(rec.get(c) for c in EXTRACT_COLUMNS))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_reader_matches_python_csv(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/extract_csv_lines.parquet"
    got = sorted((tuple(r) for r in read_extract_lines(spark.read.parquet(path)).collect()), key=repr)
    assert got == brute_force_records(path)


def test_reader_and_validator_on_made_up_lines(spark):
    header = ",".join(["legacy_flag"] + [c for c in reversed(EXTRACT_COLUMNS) if c != "lab_name"])
    n = header.count(",") + 1
    good = ",".join(["x", "12e45678", '"Dept, ""North"""', " 007"] + [""] * (n - 4))
    lines = [(1, BOM + header), (2, good), (3, ""), (4, header), (5, "a,b"), (6, good + ",extra"), (7, good)]
    # invented file content for the test
    df = spark.createDataFrame([("f.csv", i, t) for i, t in lines], "file_name string, line_number long, line string")
    recs = {r.line_number: r for r in read_extract_lines(df).collect()}
    assert sorted(recs) == [2, 5, 6, 7]
    r = recs[2]
    assert (r.lab_result_date, r.lab_result_units, r.lab_result_value, r.lab_test_code) == ("12e45678", 'Dept, "North"', " 007", None)
    assert r.lab_name is None and r.visit_id is None
    deliveries = spark.createDataFrame([("f.csv", 1, 10)], "file_name string, declared_records long, declared_columns int") \
                      .withColumn("delivered_at", F.current_timestamp())
    problems = sorted((p.line_number or 0, p.problem) for p in validate_lines(df, deliveries).collect())
    assert problems == [(0, "column_count"), (0, "missing_columns"), (0, "record_count"), (0, "unknown_columns"),
                        (4, "repeated_header"), (5, "short_record"), (6, "long_record")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [False, True])
def test_file_comes_back_exactly(spark, tmp_path, line_end, breaks):
    """Made-up values with everything that CSV has to quote; columns in another order, one unknown."""
    from starweave.sources.extract import read_extract_file
    rng = random.Random(1)
    parts = ["a", " ", '"', ",", "\\", "'", "é", "007", "\t"] + (["\n", "\r", "\r\n"] if breaks else [])
    names = [*reversed(EXTRACT_COLUMNS), "legacy_flag"]
    rows = [["".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in names] for _ in range(300)]
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8") as f:
        f.write(BOM)
        csv.writer(f, lineterminator=line_end).writerows([names, *rows])
    got = read_extract_file(spark, str(tmp_path / "in.csv"))
    assert got.columns == list(EXTRACT_COLUMNS)
    want = [tuple(v or None for v in reversed(r[:-1])) for r in rows]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_missing_column_fails_by_name(spark, tmp_path):
    from starweave.sources.extract import read_extract_file, read_visit_extract
    path = tmp_path / "in.csv"
    path.write_text(",".join(c for c in EXTRACT_COLUMNS if c != "lab_name") + "\n")
    with pytest.raises(ValueError, match="lab_name"):
        read_extract_file(spark, str(path))
    spark.createDataFrame([("v",)], "visit_id string").write.parquet(str(tmp_path / "visit_extract.parquet"))
    with pytest.raises(ValueError, match="visit_datetime"):
        read_visit_extract(spark, str(tmp_path))


def test_long_quoted_fields_and_text_after_a_closing_quote(spark):
    from pyspark.sql import functions as F

    from starweave.sources.csv_lines import split_fields
    long = "x, ""y" * 30_000
    lines = ['"' + long.replace('"', '""') + '",b', '"a"b,c', '"say ""hi""",,"d"']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string").select("i", split_fields(F.col("line"))).collect()
    assert [r[1] for r in sorted(got)] == [[long, "b"], ["ab", "c"], ['say "hi"', None, "d"]]
