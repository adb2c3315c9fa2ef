"""Number and date parsing against a plain-Python version on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gaugeworks.functions.text import clean_field, parse_ymd_date, to_number

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def py_clean(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    return None if t in ("", "NA") else t


def py_number(s):
    t = py_clean(s)
    return float(t) if t is not None and NUMBER.fullmatch(t) else None


def py_date(s):
    t = py_clean(s)
    m = DATE.match(t) if t is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


number_text = st.text(alphabet="0123456789.+-eE ,%xNA", max_size=8)
date_text = st.builds(lambda y, m, d, tail: f"{y}-{m}-{d}{tail}",
                      st.integers(1000, 9999).map(str), st.integers(0, 14).map(str),
                      st.integers(0, 33).map(lambda v: str(v).zfill(1)), st.sampled_from(["", " 10:00", "x", "1"]))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(number_text, st.none()), min_size=200, max_size=200),
       st.lists(st.one_of(date_text, st.text(alphabet="0123456789-/ ", max_size=12)), min_size=200, max_size=200))
def test_parsing_matches_python(spark, numbers, dates):
    rows = list(zip(numbers, dates))
    df = spark.createDataFrame(rows, "n string, d string")
    got = df.select(to_number(clean_field("n")).alias("n"), parse_ymd_date(clean_field("d")).alias("d")).collect()
    for (n, d), r in zip(rows, got):
        assert r.n == py_number(n), n
        assert r.d == py_date(d), d
