"""Feature pipeline on a small made-up set of observations and a yearly side table."""

import pytest

from gaugeworks.operators import features as fx


@pytest.fixture(scope="module")
def prep(spark):
    inf = float("inf")
    obs = spark.createDataFrame([
        (1, 2018, 0.5, 0.25, 2.0, None, 1.0),
        (2, 2019, None, 0.5, 1.0, None, 2.0),
        (3, 2020, None, None, None, float("nan"), 3.0),
        (4, 2021, None, None, None, None, 4.0),
        (5, 2026, inf, None, 3.0, None, 5.0),
    ], "obs_id bigint, Year int, NDVI double, NDWI double, Green_Red_Ratio double, Thermal double, chla_mean double")
    met = spark.createDataFrame([(1, 2018, None), (2, 2018, 9.0), (3, 2020, 4.0)],
                                "row_id bigint, Year int, rain double")
    return fx.prepare_features(fx.ingest_observations(obs), met, None)


def test_feature_list_prunes_empty_columns(prep):
    assert prep.features == ["Green_Red_Ratio", "NDWI", "NDVI", "NDVI_NDWI_interaction", "Green_Red_squared",
                             "NDVI_squared", "met_rain"]


def test_sanitized_vectors(prep):
    got = {r.obs_id: [r[f] for f in prep.features] for r in prep.frame.collect()}
    assert sorted(got) == [1, 2, 3, 5]                       # row 4 has no feature at all
    assert got[1] == [2.0, 0.25, 0.5, 0.125, 4.0, 0.25, 0.0]  # the first side row wins even when null
    assert got[2] == [1.0, 0.5, 0.0, 0.0, 1.0, 0.0, 0.0]
    assert got[3] == [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4.0]      # a side value alone keeps the row
    assert got[5] == [3.0, 0.0, 0.0, 0.0, 9.0, 0.0, 0.0]      # infinity becomes 0


def test_standardized_side_feature(prep):
    z = {r.obs_id: r.met_rain for r in prep.standardized().collect()}
    assert z[3] == pytest.approx(1.732051, abs=1e-6)
    assert z[1] == z[2] == z[5] == pytest.approx(-0.577350, abs=1e-6)


def test_split_flags(prep):
    flags = {r.obs_id: (r.is_train, r.is_validation, r.is_test) for r in prep.frame.collect()}
    assert flags == {1: (True, False, False), 2: (True, True, False), 3: (True, True, False),
                     5: (False, False, False)}


def test_missing_year_column_fails(spark):
    obs = spark.createDataFrame([(1, 0.5)], "obs_id bigint, NDVI double")
    with pytest.raises(Exception, match="Year"):
        fx.ingest_observations(obs)


def test_no_feature_left_fails(spark):
    obs = spark.createDataFrame([(1, 2018, None, 1.0)], "obs_id bigint, Year int, NDVI double, chla_mean double")
    with pytest.raises(fx.NoDataError):
        fx.prepare_features(obs, None, None)


def test_target_groups_need_all_columns():
    groups = fx.resolve_target_groups(["chla_mean", "tss_mean", "tss_std"])
    avail = {g.name: (g.available, g.missing) for g in groups}
    assert avail["Chla_mean"] == (True, ())
    assert avail["TSS_stats"][0] is False and avail["TSS_stats"][1][0] == "tss_p10"
    with pytest.raises(fx.NoDataError):
        fx.resolve_target_groups(["other"])


def test_first_match_lookup_never_multiplies_rows(spark):
    from gaugeworks.operators.joins import first_match_lookup
    obs = spark.createDataFrame([(1, 2018), (2, None), (3, 2030)], "obs_id bigint, Year int")
    side = spark.createDataFrame([(5, 2018, 1.0, "s"), (2, 2018, None, "t"), (9, 2018, 7.0, "u")],
                                 "row_id bigint, Year int, v double, station string")
    got = {r.obs_id: r.met_v for r in first_match_lookup(obs, side, prefix="met_").collect()}
    assert got == {1: None, 2: None, 3: None}                 # row_id 2 is first and its value is null
