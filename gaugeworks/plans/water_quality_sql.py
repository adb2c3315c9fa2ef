"""Reference SQL (DuckDB dialect) for the water-quality steps that SQL can state.

Tables are registered as views under their own names (``observations``,
``met_annual``, ``soil_annual``, ``norm_params``). Model outputs have no SQL
form; they are tested against closed forms and laws instead.
"""

from __future__ import annotations

from gaugeworks.config import SPECTRAL_FEATURES, target_groups

_MET = ("rain_mm", "air_temp_c", "humidity_pct", "wind_ms", "evap_mm")
_SOIL = ("moisture", "organic_carbon_pct", "ph", "lai", "ground_ndvi")


def _is_nan(c: str) -> str:
    # isnan misses NaN payloads with unusual bits, so the text form is checked too.
    return f"(isnan({c}) OR lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


def _nn(c: str) -> str:
    """A double column with NaN turned into null."""
    return f"CASE WHEN {_is_nan(c)} THEN NULL ELSE {c} END"


PARAMETER_ROW = "SELECT * FROM norm_params ORDER BY param_id LIMIT 1"

_SIDE = f"""met1 AS (
  SELECT "Year", {', '.join(f'first({_nn(c)} ORDER BY row_id) AS met_{c}' for c in _MET)}
  FROM met_annual GROUP BY "Year"
),
soil1 AS (
  SELECT "Year", {', '.join(f'first({_nn(c)} ORDER BY row_id) AS soil_{c}' for c in _SOIL)}
  FROM soil_annual GROUP BY "Year"
)"""

FIRST_MATCH_LOOKUP = f"""WITH {_SIDE}
SELECT o.obs_id, o."Year", {', '.join(f'm.met_{c}' for c in _MET)}, {', '.join(f's.soil_{c}' for c in _SOIL)}
FROM observations o LEFT JOIN met1 m ON o."Year" = m."Year" LEFT JOIN soil1 s ON o."Year" = s."Year\""""

INTERACTION_FEATURES = f"""SELECT obs_id,
  {_nn('NDVI')} * {_nn('NDWI')} AS NDVI_NDWI_interaction,
  {_nn('Green_Red_Ratio')} * {_nn('Green_Red_Ratio')} AS Green_Red_squared,
  {_nn('NDVI')} * {_nn('NDVI')} AS NDVI_squared
FROM observations"""

PERIOD_LABEL = """SELECT DISTINCT "Year", CASE WHEN "Year" <= 2020 THEN 'Training' ELSE 'Testing' END AS Data_Source
FROM observations WHERE "Year" IS NOT NULL"""

SORT_BY_YEAR = """SELECT row_number() OVER (ORDER BY "Year" ASC NULLS LAST, obs_id ASC) AS position, obs_id, "Year"
FROM observations"""

_CANDIDATES = list(SPECTRAL_FEATURES) + ["NDVI_NDWI_interaction", "Green_Red_squared", "NDVI_squared"] \
    + [f"met_{c}" for c in _MET] + [f"soil_{c}" for c in _SOIL]

_WIDE = f"""WITH {_SIDE},
wide AS (
  SELECT o.obs_id, o."Year", {', '.join(_nn('o.' + c) + ' AS ' + c for c in SPECTRAL_FEATURES)},
         {_nn('o.NDVI')} * {_nn('o.NDWI')} AS NDVI_NDWI_interaction,
         {_nn('o.Green_Red_Ratio')} * {_nn('o.Green_Red_Ratio')} AS Green_Red_squared,
         {_nn('o.NDVI')} * {_nn('o.NDVI')} AS NDVI_squared,
         {', '.join(f'm.met_{c}' for c in _MET)}, {', '.join(f's.soil_{c}' for c in _SOIL)}
  FROM observations o LEFT JOIN met1 m ON o."Year" = m."Year" LEFT JOIN soil1 s ON o."Year" = s."Year"
),
counts AS (
  SELECT {', '.join(f'count({c}) AS "{c}"' for c in _CANDIDATES)} FROM wide
),
features AS (
  SELECT row_number() OVER (ORDER BY idx) AS position, feature FROM (
    {' UNION ALL '.join(f"SELECT {i} AS idx, '{c}' AS feature, \"{c}\" AS n FROM counts" for i, c in enumerate(_CANDIDATES))}
  ) WHERE n > 0
)"""

SELECT_FEATURES = _WIDE + "\nSELECT CAST(position AS INTEGER) AS position, feature FROM features"

# The row filter tests the raw columns directly (NaN is missing, infinity present).
_PRESENT = " OR ".join(
    [f"(o.{c} IS NOT NULL AND NOT {_is_nan('o.' + c)})" for c in SPECTRAL_FEATURES]
    + [f"m.met_{c} IS NOT NULL" for c in _MET] + [f"s.soil_{c} IS NOT NULL" for c in _SOIL])

_KEPT = f"""WITH {_SIDE},
kept AS (
  SELECT o.obs_id, o."Year"
  FROM observations o LEFT JOIN met1 m ON o."Year" = m."Year" LEFT JOIN soil1 s ON o."Year" = s."Year"
  WHERE {_PRESENT}
)"""

DROP_FEATURELESS_ROWS = _KEPT + '\nSELECT obs_id, "Year" FROM kept'

YEAR_SPLIT = _KEPT + """
SELECT obs_id, "Year", coalesce("Year" <= 2020, false) AS is_train,
       coalesce("Year" IN (2019, 2020), false) AS is_validation,
       coalesce("Year" BETWEEN 2021 AND 2025, false) AS is_test
FROM kept"""

OBSERVATION_INGEST = f"""SELECT obs_id, source, sheet_row, station, "Year", {_nn('NDVI')} AS NDVI, {_nn('Thermal')} AS Thermal,
       {_nn('chla_mean')} AS chla_mean
FROM observations"""

_KEPT_WIDE = _WIDE + f""",
kept AS (
  SELECT o.obs_id, o."Year"
  FROM observations o LEFT JOIN met1 m ON o."Year" = m."Year" LEFT JOIN soil1 s ON o."Year" = s."Year"
  WHERE {_PRESENT}
),
kept_wide AS (
  SELECT w.* FROM wide w JOIN kept k ON w.obs_id = k.obs_id
)"""

_SANITIZED = _KEPT_WIDE + f""",
raw_long AS (
  SELECT obs_id, feature, raw
  FROM (SELECT obs_id, {', '.join(_CANDIDATES)} FROM kept_wide)
  UNPIVOT INCLUDE NULLS (raw FOR feature IN ({', '.join(_CANDIDATES)}))
),
sanitized AS (
  SELECT r.obs_id, r.feature,
         CASE WHEN TRY_CAST(r.raw AS FLOAT) IS NULL OR {_is_nan('TRY_CAST(r.raw AS FLOAT)')}
                   OR isinf(TRY_CAST(r.raw AS FLOAT)) THEN CAST(0 AS FLOAT)
              ELSE TRY_CAST(r.raw AS FLOAT) END AS value
  FROM raw_long r JOIN features f ON r.feature = f.feature
)"""

SANITIZE_FEATURES = _SANITIZED + "\nSELECT obs_id, feature, value FROM sanitized"

STANDARDIZE_FEATURES = _SANITIZED + """,
stats AS (
  SELECT feature, avg(CAST(value AS DOUBLE)) AS m, stddev_pop(CAST(value AS DOUBLE)) AS s FROM sanitized GROUP BY feature
)
SELECT x.obs_id, x.feature,
       CASE WHEN st.s = 0 THEN CAST(x.value AS DOUBLE) - st.m ELSE (CAST(x.value AS DOUBLE) - st.m) / st.s END AS z
FROM sanitized x JOIN stats st ON x.feature = st.feature"""

_GROUPS = [(g, t, i + 1) for g, ts in target_groups() for i, t in enumerate(ts)]
_GROUP_TARGETS: dict[str, list[str]] = {}
for _g, _t, _ in _GROUPS:
    _GROUP_TARGETS.setdefault(_g, []).append(_t)

_TARGETS = _KEPT + f""",
obs_targets AS (
  SELECT k.obs_id, k."Year", {', '.join(f"{_nn('o.' + t)} AS {t}" for _, t, _ in _GROUPS)}
  FROM kept k JOIN observations o ON k.obs_id = o.obs_id
),
target_long AS (
  {' UNION ALL '.join(f"SELECT obs_id, \"Year\", '{g}' AS Target_Group, '{t}' AS target, {i} AS target_position, {t} AS actual, "
                      f"({' AND '.join(f'{x} IS NOT NULL' for x in _GROUP_TARGETS[g])}) AS complete FROM obs_targets"
                      for g, t, i in _GROUPS)}
)"""

TARGET_LONG = _TARGETS + """
SELECT obs_id, "Year", Target_Group, target, CAST(target_position AS INTEGER) AS target_position, actual
FROM target_long"""

INCOMPLETE_TARGET_REPORT = _TARGETS + """,
per_row AS (
  SELECT DISTINCT obs_id, "Year", Target_Group, complete FROM target_long
),
splits AS (
  SELECT 'train' AS split, obs_id, Target_Group, complete FROM per_row WHERE "Year" <= 2020
  UNION ALL SELECT 'validation', obs_id, Target_Group, complete FROM per_row WHERE "Year" IN (2019, 2020)
  UNION ALL SELECT 'test', obs_id, Target_Group, complete FROM per_row WHERE "Year" BETWEEN 2021 AND 2025
),
groups AS (SELECT DISTINCT Target_Group FROM target_long),
split_names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) v(split))
SELECT g.Target_Group, n.split, count(s.obs_id) AS n_rows, count(s.obs_id) FILTER (WHERE NOT s.complete) AS n_incomplete
FROM groups g CROSS JOIN split_names n
LEFT JOIN splits s ON s.Target_Group = g.Target_Group AND s.split = n.split
GROUP BY g.Target_Group, n.split"""

STANDARDIZE_TARGETS = _TARGETS + """
SELECT Target_Group, target, avg(actual) AS mean,
       CASE WHEN coalesce(stddev_pop(actual), 0) = 0 THEN 1.0 ELSE stddev_pop(actual) END AS sd,
       count(actual) AS n_train
FROM (SELECT Target_Group, target, CASE WHEN "Year" <= 2020 AND complete THEN actual END AS actual FROM target_long)
GROUP BY Target_Group, target"""

_MEANS = [t for g, ts in target_groups() if g.endswith("_mean") for t in ts]


def _finite(c: str) -> str:
    return f"CASE WHEN {_is_nan(c)} OR isinf({c}) THEN NULL ELSE {c} END"


WATER_QUALITY_TRENDS = f"""WITH long AS (
  {' UNION ALL '.join(f'''SELECT station, '{t}' AS target, "Year" AS year, {_finite(t)} AS value FROM observations''' for t in _MEANS)}
),
yearly AS (SELECT station, target, year, median(value) AS value FROM long WHERE value IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
sizes AS (SELECT station, target, count(*) AS n FROM yearly GROUP BY ALL),
ties AS (
  SELECT station, target, sum(t * (t - 1) * (2 * t + 5)) AS tied
  FROM (SELECT station, target, count(*) AS t FROM yearly GROUP BY station, target, value) GROUP BY ALL
),
pairs AS (
  SELECT a.station, a.target, median((b.value - a.value) / (b.year - a.year)) AS slope, sum(sign(b.value - a.value)) AS s
  FROM yearly a JOIN yearly b ON a.station = b.station AND a.target = b.target AND a.year < b.year GROUP BY ALL
)
SELECT z.station, z.target, CAST(z.n AS INTEGER) AS n_years, p.slope AS slope_per_year, CAST(p.s AS INTEGER) AS s,
       CASE WHEN p.s = 0 THEN 0.0 ELSE (p.s - sign(p.s)) / sqrt((z.n * (z.n - 1) * (2 * z.n + 5) - t.tied) / 18) END AS z
FROM sizes z JOIN ties t USING (station, target) LEFT JOIN pairs p USING (station, target)"""

FEATURE_DRIFT_REPORT = _KEPT_WIDE + f""",
long AS (
  {' UNION ALL '.join(f"""SELECT obs_id, "Year", '{c}' AS feature, {_finite(c)} AS value FROM kept_wide""" for c in _CANDIDATES)}
),
split AS (
  SELECT feature, value, "Year" <= 2020 AS train, "Year" BETWEEN 2021 AND 2025 AS test FROM long
  WHERE "Year" <= 2025 AND feature IN (SELECT feature FROM features)
),
stats AS (
  SELECT feature, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0 END) FILTER (WHERE train) AS missing_train,
         avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0 END) FILTER (WHERE test) AS missing_test,
         avg(value) FILTER (WHERE train) AS mean_train, avg(value) FILTER (WHERE test) AS mean_test,
         stddev_pop(value) FILTER (WHERE train) AS sd, min(value) FILTER (WHERE train) = max(value) FILTER (WHERE train) AS constant,
         count(value) FILTER (WHERE train) AS na, count(value) FILTER (WHERE test) AS nb
  FROM split GROUP BY feature
),
running AS (
  SELECT feature, count(*) FILTER (WHERE train) OVER w AS a, count(*) FILTER (WHERE test) OVER w AS b
  FROM split WHERE value IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY value RANGE UNBOUNDED PRECEDING)
),
gaps AS (SELECT r.feature, max(abs(a / na - b / nb)) AS ks FROM running r JOIN stats s ON r.feature = s.feature WHERE na > 0 AND nb > 0 GROUP BY ALL)
SELECT s.feature, missing_train, missing_test, mean_train, mean_test,
       CASE WHEN NOT constant THEN (mean_test - mean_train) / sd END AS shift, g.ks
FROM stats s LEFT JOIN gaps g ON s.feature = g.feature"""

SELECT_BEST_FEATURES = _SANITIZED + _TARGETS[len(_KEPT):] + """,
joined AS (
  SELECT t.Target_Group, t.target, s.feature, CAST(s.value AS DOUBLE) AS x, t.actual AS y
  FROM target_long t JOIN sanitized s ON t.obs_id = s.obs_id WHERE t."Year" <= 2020 AND t.complete
),
scores AS (
  SELECT Target_Group, target, feature,
         CASE WHEN count(*) < 3 OR min(x) = max(x) OR min(y) = max(y) THEN 0.0
              ELSE corr(x, y) ** 2 / (1 - corr(x, y) ** 2) * (count(*) - 2) END AS f_score
  FROM joined GROUP BY ALL
)
SELECT Target_Group, target, CAST(rank AS INTEGER) AS rank, feature, f_score
FROM (SELECT s.*, row_number() OVER (PARTITION BY target ORDER BY f_score DESC, f.position) AS rank FROM scores s JOIN features f USING (feature))
WHERE rank <= 15"""
