"""Round trips of the sinks, run-scoped overwrite, global positions and the upload upsert."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugeworks.operators.ordering import global_position
from gaugeworks.plans import upsert
from gaugeworks.sources import csvfiles
from gaugeworks.sources import uploads
from gaugeworks.sources.tables import MissingSourceError, read_table
from tests.compliance_fixture import tables


def test_tagged_upload_scan_matches_columns_by_name(spark, tmp_path):
    base = str(tmp_path)
    files = {
        "a.csv": "city,date,environmental_score\nx,2024-01-01,80\n",
        "b.csv": "date,environmental_score,remarks\n2024-02-01,70,\"note, with comma\"\n",
    }
    for name, text in files.items():
        with open(os.path.join(base, name), "w") as fh:
            fh.write(text)
    manifest = spark.createDataFrame([
        ("a.csv", "city,date,environmental_score", 1, "alpha"),
        ("b.csv", "date,environmental_score,remarks", 2, "beta")],
        "file_path string, header_line string, file_id bigint, city_label string")
    got = {r.file_id: r for r in csvfiles.tagged_upload_scan(
        spark, manifest, ("date", "environmental_score", "remarks"), base_path=base).collect()}
    assert (got[1].city, got[1].date, got[1].environmental_score, got[1].remarks) == ("alpha", "2024-01-01", "80", None)
    assert (got[2].city, got[2].remarks) == ("beta", "note, with comma")


def test_missing_required_source_fails_and_optional_is_skipped(spark, tmp_path):
    with pytest.raises(MissingSourceError):
        read_table(spark, str(tmp_path), "nowhere")
    with pytest.warns(UserWarning):
        assert read_table(spark, str(tmp_path), "nowhere", required=False) is None


def test_global_position_matches_a_window(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"),
                                  F.when(F.col("id") % 9 == 0, None).otherwise(F.col("id") % 13).alias("y"))
    order = [F.col("y").asc_nulls_last(), F.col("k").asc()]
    got = global_position(df, order, num_partitions=7)
    expect = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.select("position", "k").collect()) == sorted(expect.select("position", "k").collect())


def test_upsert_equals_records_and_replays_cleanly(spark, tmp_path):
    t = tables(spark)
    target = str(tmp_path / "target")
    a = upsert.apply_uploads(spark, t["compliance_rows"], t["upload_files"], t["sites"], target, period="day")
    expect = uploads.compliance_records(t["compliance_rows"], t["upload_files"], t["sites"])
    assert a.exceptAll(expect).count() == 0 and expect.exceptAll(a).count() == 0
    b = upsert.apply_uploads(spark, t["compliance_rows"], t["upload_files"], t["sites"], target, period="day",
                             replay=True)
    assert b.exceptAll(expect).count() == 0 and expect.exceptAll(b).count() == 0


def test_upsert_pass_size_does_not_change_the_table(spark, tmp_path):
    t = tables(spark)
    expect = uploads.compliance_records(t["compliance_rows"], t["upload_files"], t["sites"])
    for per_pass in (1, 2, None):
        target = str(tmp_path / f"target_{per_pass}")
        got = upsert.apply_uploads(spark, t["compliance_rows"], t["upload_files"], t["sites"], target,
                                   period="day", batches_per_pass=per_pass)
        assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_upsert_resumes_after_a_stop(spark, tmp_path):
    t = tables(spark)
    target = str(tmp_path / "target")
    files = t["upload_files"]
    first_day = files.agg(F.min(F.date_trunc("day", "uploaded_at"))).first()[0]
    # A stop after the first day's uploads: only those were applied and committed.
    early = files.where(F.date_trunc("day", "uploaded_at") == F.lit(first_day))
    upsert.apply_uploads(spark, t["compliance_rows"], early, t["sites"], target, period="day")
    got = upsert.apply_uploads(spark, t["compliance_rows"], files, t["sites"], target, period="day")
    expect = uploads.compliance_records(t["compliance_rows"], files, t["sites"])
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
    commits = spark.read.parquet(f"{target}_commits")
    assert commits.count() == commits.distinct().count()


def test_unreadable_optional_table_is_skipped(spark, tmp_path):
    (tmp_path / "side.parquet").write_bytes(b"not a table")  # made up for the test
    with pytest.warns(UserWarning):
        assert read_table(spark, str(tmp_path), "side", required=False) is None


def test_upload_files_with_blanks_in_their_names(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    (folder / "north side é.csv").write_text("date,city\n2024-01-01,a\n")
    manifest = spark.createDataFrame([(1, "uploads/north side é.csv", "date,city", "north")],
                                     "file_id bigint, file_path string, header_line string, city_label string")
    for base in (str(tmp_path), f"file://{tmp_path}"):
        assert [tuple(r) for r in csvfiles.tagged_upload_scan(spark, manifest, ("date",), base).collect()] == [(1, "north", "2024-01-01")]


def test_later_upload_of_a_committed_year_is_applied(spark, tmp_path):
    t = tables(spark)
    files = t["upload_files"].orderBy("file_id").collect()
    schema = t["upload_files"].schema
    target = str(tmp_path / "records")
    apply = lambda some: upsert.apply_uploads(spark, t["compliance_rows"], spark.createDataFrame(some, schema), t["sites"], target)
    apply(files[:1])
    whole = sorted(r.row_id for r in apply(files).collect())
    fresh = upsert.apply_uploads(spark, t["compliance_rows"], t["upload_files"], t["sites"], str(tmp_path / "fresh"))
    assert whole == sorted(r.row_id for r in fresh.collect()) and len(whole) > 1
    empty = {**files[0].asDict(), "file_id": 10_000, "uploaded_at": max(f.uploaded_at for f in files) + timedelta(days=1)}
    gone = {r.file_id for r in files if r.file_path == files[0].file_path}
    left = apply([*files, tuple(empty[c] for c in schema.names)])
    assert sorted(r.row_id for r in left.collect()) == sorted(
        r.row_id for r in fresh.join(t["compliance_rows"].select("row_id", "file_id").distinct(), "row_id").collect() if r.file_id not in gone)


def test_lines_that_arrive_after_their_file_was_committed(spark, tmp_path):
    t = tables(spark)
    rows, target = t["compliance_rows"], str(tmp_path / "records")
    apply = lambda lines: upsert.apply_uploads(spark, lines, t["upload_files"], t["sites"], target)
    before = apply(rows.where("row_id % 3 > 0")).count()
    expect = uploads.compliance_records(rows, t["upload_files"], t["sites"])
    got = apply(rows)
    assert before < got.count() and got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
