"""Digests that stand for rows. All rows are made up."""

from conftest import extract_rows

from starweave.functions.rows import digest
from starweave.plans.quality import conflicting_key_rows


def test_equal_for_equal_arrays_only(spark):
    values = [["a", None], [None, "a"], ["a", ""], ["", "a"], ["a,b", None], ["a", "b"], ['a","b', None], ["a"], [], ["x" * 9999]]
    rows = spark.createDataFrame([(v,) for v in values * 2], "v array<string>").select(digest("v").alias("d")).collect()
    assert len({bytes(r.d) for r in rows}) == len(values) and {len(r.d) for r in rows} == {32}


def test_versions_are_compared_by_digest(spark, tmp_path):
    extract_rows(spark, [{"visit_id": "v", "patient_id": "p", "patient_city": c} for c in (None, "", "a", "a")]).write.parquet(f"{tmp_path}/visit_extract.parquet")
    found = conflicting_key_rows(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("DimPatient", "p", 3, 4)]
    assert "sha2" in found._jdf.queryExecution().toString()
