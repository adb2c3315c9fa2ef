"""The jobs that load inputs and write results, run over stored tables."""

import shutil

import pytest

from gaugeworks.plans import compliance as cj
from gaugeworks.plans import water_quality as wj
from gaugeworks.sources.tables import MissingSourceError


def test_csv_files_hold_every_row_and_gap(spark, small_dir, tmp_path):
    got = {r.table: r for r in cj.csv_sink(spark, small_dir, out_dir=str(tmp_path)).collect()}
    expected = {"consolidated_city_data": cj.records(spark, small_dir), "national_summary": cj.national_summary(spark, small_dir),
                "city_level_summary": cj.city_summary(spark, small_dir)}
    assert set(got) == set(expected)
    for name, table in expected.items():
        rows = table.collect()
        assert (got[name].rows_read, got[name].null_cells) == (len(rows), sum(v is None for r in rows for v in r))


def test_an_absent_side_table_is_listed_and_an_absent_core_table_fails(spark, small_dir, tmp_path):
    for name in ("observations", "norm_params", "met_annual"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    with pytest.warns(UserWarning, match="soil_annual"):
        got = {r.source: r for r in wj.optional_source(spark, str(tmp_path)).collect()}
    assert not got["soil_annual"].loaded and got["soil_annual"].n_rows is None
    assert got["observations"].n_rows == spark.read.parquet(f"{small_dir}/observations.parquet").count()
    with pytest.raises(MissingSourceError, match="norm_params"):
        (tmp_path / "norm_params.parquet").unlink()
        wj.optional_source(spark, str(tmp_path))


def test_a_rerun_replaces_only_its_own_rows(spark, small_dir, tmp_path):
    n = spark.read.parquet(f"{small_dir}/observations.parquet").count()
    for run in ("a", "b", "a"):
        counts = wj.run_scoped_sink(spark, small_dir, run_id=run, out_dir=str(tmp_path / "runs"))
    assert {r.run_id: r.n_rows for r in counts.collect()} == {"a": n, "b": n}


def test_multi_target_groups_get_one_model_per_target(spark, small_dir):
    several = {(r.obs_id, r.target): r.predicted for r in wj.multi_output(spark, small_dir).collect()}
    single = {(r.obs_id, r.target): r.predicted for r in wj.ridge(spark, small_dir).collect()}
    assert several == {k: v for k, v in single.items() if not k[1].endswith("_mean")}
