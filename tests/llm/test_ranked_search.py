"""Ranking against a direct computation over all pairs, on small texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gaugeworks.llm import ranked_search
from gaugeworks.llm.ranked_search import Tree, ranked_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


def expected(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    result = {}
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 20 * m))
                        for w in set(terms(text)) if w in bag)
            if score > 0 and i is not None:
                scores.append((-score, i))
        result |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return result


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(7)
    vocabulary = ["Alpha", "beta", "gamma", "DELTA", "épsilon", "Ünit", "zeta", "x1", "42", "omega"] + [f"w{i}" for i in range(60)]
    prose = lambda n: " ".join(draw.choice(vocabulary) + draw.choice(["", ",", ".", "-"]) for _ in range(n))
    docs = [(i, prose(draw.randrange(1, 60))) for i in range(300)]
    docs += [(i, docs[5][1]) for i in range(300, 330)]  # equal scores
    docs += [(330, None), (331, ""), (332, "?! ..."), (None, "alpha beta"), (333, prose(60000)), (334, docs[6][1]), (334, docs[6][1])]
    items = [(i, prose(12)) for i in range(30)] + [(30, docs[5][1]), (30, docs[5][1]), (31, None), (32, ""), (33, "absent"), (None, "alpha")]
    return docs, items


@pytest.mark.parametrize("cells", [ranked_search.MATRIX_CELLS, 700])
def test_equals_all_pairs(spark, tables, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "MATRIX_CELLS", cells)  # a small one makes many blocks of queries and documents
    docs, items = tables
    if cells == 700:
        items = items[25:]
    left = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, Rank int").repartition(5)
    right = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in ranked_documents(left, right, 7).collect()}
    assert got == expected(docs, {i for i in items if i[0] is not None}, 7)


def test_nodes_hold_the_maxima_of_their_rows():
    matrix = np.random.default_rng(1).integers(0, 50, (531, 13)).astype(float)
    tree = Tree(matrix)
    assert sorted(tree.order) == list(range(531)) and (tree.levels[-1] == matrix[tree.order]).all()
    for above, below in zip(tree.levels, tree.levels[1:]):
        assert all((above[i] == below[8 * i : 8 * i + 8].max(axis=0)).all() for i in range(len(above)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "alpha")], "item_id bigint, text string")
    assert ranked_documents(docs, items).collect() == []
    assert ranked_documents(items.toDF("doc_id", "text"), items.limit(0)).collect() == []
