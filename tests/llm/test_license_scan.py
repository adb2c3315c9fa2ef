"""Licence detection on small texts made up for the test."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gaugeworks.llm.license_rules import rules
from gaugeworks.llm.license_scan import find_licenses, outermost

PHRASES = {"under the mit license": "mit", "cc by nc": "cc-by-nc", "a b a": "aba"}
FILLER = "lorem ipsum, dolor sit amet.\n" * 12000

TEXTS = {
    0: None,
    1: "",
    2: "... !",
    3: "Released under the MIT License.",
    4: "Released under the MIT License.",
    5: "Is it A b, a-B a?",
    6: FILLER + "SPDX-License-Identifier: GPL-3.0-or-later",
    7: "Commit: mit licensed? No licence here.",
    8: "Übersicht: licensed under CC BY-NC 4.0, all else under the GNU Lesser General Public License v2.1",
    9: "https://creativecommons.org/licenses/by-nc-sa/4.0/",
}


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()], "doc_id bigint, text string, Licenses string").repartition(2)
    return {r.doc_id: r for r in find_licenses(docs, PHRASES).collect()}


def labels(row):
    return [(x.label, x.form) for x in row.licenses]


def test_texts_without_words_have_no_license(found):
    assert len(found) == len(TEXTS)
    assert all((found[i].n_words, found[i].licenses, found[i].license_score) == (0, [], 0.0) for i in (0, 1, 2))
    assert found[7].licenses == []


def test_spans_are_characters_of_the_text(found):
    for i, expected in ((3, ["under the MIT License"]), (6, ["SPDX-License-Identifier: GPL-3.0-or-later"]),
                        (8, ["licensed under CC BY-NC 4.0", "CC BY-NC", "GNU Lesser General Public License v2.1"])):
        assert {TEXTS[i][x.start : x.end] for x in found[i].licenses} >= set(expected[1:] or [expected[0]])


def test_phrases_stay_and_weaker_rules_give_way(found):
    assert ("mit", "phrase") in labels(found[3]) and found[3].licenses == found[4].licenses
    assert [x.word for x in found[5].licenses] == [2, 4]  # overlapping places of one phrase both count
    assert labels(found[6]) == [("gpl-3", "tag")] and found[6].license_score == 1.0
    assert {x[0] for x in labels(found[8])} == {"cc-by-nc", "lgpl-2.1"}
    assert labels(found[9]) == [("cc-by-nc-sa", "text")]


def test_containment_equals_a_comparison_of_all_pairs():
    draw = random.Random(5)
    for _ in range(300):
        spans = {(a, a + draw.randrange(1, 9), draw.randrange(3)) for a in (draw.randrange(12) for _ in range(draw.randrange(12)))}
        all_of = [(*s, i) for i, s in enumerate(sorted(spans))]
        inside = lambda f, g: g[0] <= f[0] and f[1] <= g[1] and (g[2] < f[2] or g[2] == f[2] and g[:2] != f[:2])
        # A detection that gives way still lies inside whatever it gave way to, so all others may be compared.
        assert outermost(all_of) == sorted(f for f in all_of if f[2] == 0 or not any(inside(f, g) for g in all_of))


@settings(max_examples=1500, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_whatever_a_rule_matches_holds_its_keyword(data):
    rule = data.draw(st.sampled_from(rules()))
    assert rule.keyword in data.draw(st.from_regex(re.compile(rule.pattern.pattern[:-5]), fullmatch=True))


def test_hundreds_of_rules():
    assert len(rules()) > 200


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id bigint, text string"), PHRASES).collect() == []
