"""Each text operator against a brute-force version, on small rows made up for the test."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeworks.llm import (bpe, decontamination, exact_dedup, jaccard_join, language_id, line_dedup, quality, secret_scan,
                            sequences, substring_dedup, suffix_dedup)

VOCABULARY = ["alpha", "Beta", "gamma,", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa"]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) + str(draw.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 45)
    rows = [None, "", " \n\t ", "one", "one", "two words", prose(2), prose(2), prose(2) + " more", shared + "\n" + prose(3),
            prose(4, 30) + "\n" + shared + "\n" + prose(5, 20), prose(6, 3000), "x" * 5000, "ab" * 900 + " " + "ab" * 900]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With a column whose name a result also has."""
    return spark.createDataFrame([(i, t, "en", "mine") for i, t in texts.items()],
                                 "doc_id bigint, text string, lang string, N_Words string").repartition(3)


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def test_benchmark_hits(spark, docs, texts, monkeypatch):
    items = {1: " ".join(words_of(texts[9])[5:25]), 2: "Two WORDS", 3: None, 4: "", 5: "not there at all"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    for block_bytes in (decontamination.BLOCK_BYTES, 100):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, benchmark).collect()}
        for i, text in texts.items():
            own, hit, found = words_of(lower(text), pattern), set(), set()
            for item, passage in items.items():
                theirs = words_of(lower(passage), pattern)
                n = min(10, len(theirs))
                windows = {tuple(theirs[s : s + n]) for s in range(len(theirs) - n + 1)} if n else set()
                for s in range(len(own) - n + 1):
                    if tuple(own[s : s + n]) in windows:
                        hit.update(range(s, s + n))
                        found.add(item)
            assert (got[i].n_words, got[i].hit_words, got[i].hit_items) == (len(own), sorted(hit), sorted(found))


def test_exact_copies_are_told_apart_by_their_bytes(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    stream = spark.readStream.schema(docs.schema).parquet(str(tmp_path / "docs"))
    rows = lambda d: d.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"), "_metadata")
    weak = lambda text: F.encode(F.substring(text, 1, 1), "UTF-8")  # different texts share it
    for name, digest in (("whole", exact_dedup.sha256), ("weak", weak)):
        seen = exact_dedup.seen_digests(rows(stream), str(tmp_path / name), digest)
        got = exact_dedup.keepers(rows(spark.read.parquet(str(tmp_path / "docs"))).select("id", "text"), seen, digest)
        groups = {i: [j for j, t in texts.items() if (t or "") == (texts[i] or "")] for i in texts}
        assert {r.id: (r.keep_id, r.copies) for r in got.collect()} == {i: (max(g), len(g)) for i, g in groups.items()}


def test_encoding_equals_the_tokenizer_at_any_leaf_size(texts):
    whole = Tokenizer.from_file(TOKENIZER)
    odd = ["<|endoftext|>", "a<|startoftext|>b" * 40, "don't WE'LL 123  x y", "é" * 700, "haha" * 300 + "!?" * 300]
    column = pa.array([*texts.values(), *odd])
    for leaf in (3, 17, 1024):
        codec = bpe.Codec(TOKENIZER, leaf)
        ids, first = codec.encode(column)
        expected = [whole.encode(t or "", add_special_tokens=False).ids for t in column.to_pylist()]
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected
        assert codec.decode(ids, first) == [whole.decode(e, skip_special_tokens=False) for e in expected]


def test_new_words_are_encoded_many_at_once(monkeypatch):
    codec = bpe.Codec(TOKENIZER)
    whole, handed = codec.whole, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    monkeypatch.setattr(codec, "whole", Counting())
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 300)
    words = [f"w{i:b}x{i}," for i in range(900)] + ["a|b", "~", "a~b", "|", "~~", "e\u0301~"]
    for part in (words, words[::-1], words[:400], words[200:600], words):  # some are known by then, some forgotten
        ids, first = codec.encode(pa.array([" ".join(part), None, part[0]]))
        expected = [whole.encode(t, add_special_tokens=False).ids for t in (" ".join(part), "", part[0])]
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected
    assert len(handed) < 50


def test_encode_and_decode_columns(docs):
    rows = bpe.decode(bpe.encode(docs, TOKENIZER), TOKENIZER).collect()
    assert {r.doc_id: r.decoded_text for r in rows}[3] == "one</w>" and len(rows) == docs.count()


def test_repeated_bytes(docs, texts):
    counts = Counter()
    data = {i: (t or "").encode() for i, t in texts.items()}
    for d in data.values():
        counts.update(d[s : s + 60] for s in range(len(d) - 59))
    for r in suffix_dedup.drop_repeated_bytes(docs, length=60).collect():
        d = data[r.doc_id]
        gone = {s + k for s in range(len(d) - 59) if counts[d[s : s + 60]] > 1 for k in range(60)}
        assert (r.n_removed, r.kept) == (len(gone), bytes(b for i, b in enumerate(d) if i not in gone))
        assert r.n_spans == sum(i - 1 not in gone for i in gone)


def test_suffix_array_sorts_all_suffixes():
    draw = random.Random(3)
    for _ in range(200):
        symbols = [draw.randrange(4) for _ in range(draw.randrange(1, 60))]
        assert suffix_dedup.suffix_array(np.array(symbols), 64).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_repeated_passages(docs, texts):
    got, seen = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(docs, length=8).collect()}, set()
    for i, text in texts.items():
        own, gone = words_of(text), set()
        for s in range(len(own) - 7):
            window = tuple(own[s : s + 8])
            gone.update(range(s, s + 8) if window in seen else ())
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert got[i].kept == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_crowded_anchors_give_the_same_result(docs, monkeypatch):
    from gaugeworks.llm import repeated_windows

    usual = sorted(substring_dedup.drop_repeated_passages(docs, length=8).collect())
    monkeypatch.setattr(repeated_windows, "CROWD", 1)
    assert sorted(substring_dedup.drop_repeated_passages(docs, length=8).collect()) == usual


def test_similar_groups(docs, texts):
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {**{i: i for i in texts}, 4: 3, 7: 6, 8: 6}
    assert {r.doc_id for r in jaccard_join.one_of_each_group(docs).collect()} == set(texts) - {4, 7, 8}


def test_only_texts_that_are_compared_leave_their_task(spark):
    rows = [(i, i * 7919, prose(i)) for i in range(200)]
    docs = spark.createDataFrame(rows, "id bigint, doc bigint, text string").repartition(4)
    codes = jaccard_join._encoded(docs, docs.where("id IN (3, 90)").select("doc"), 5, jaccard_join.sketch).collect()
    wanted = jaccard_join.gram_sets(pa.array([rows[3][2], rows[90][2]]), 5)
    assert set(jaccard_join._nodes(*wanted).tolist()) <= {r.node for r in codes} and len(codes) < 10


def test_sketches_rule_out_long_texts_with_a_common_passage():
    draw = np.random.default_rng(1)
    for n, m, shared in ((3000, 3000, 1500), (2100, 1900, 1000), (2000, 2000, 1800), (2100, 1900, 1800), (40, 36, 35), (1, 1, 1)):
        grams = np.unique(draw.integers(0, 1 << 63, 2 * (n + m)).astype(np.uint64))
        draw.shuffle(grams)
        a, b = np.sort(grams[:n]), np.sort(grams[n - shared : n - shared + m])
        linked = jaccard_join.shared_enough(a, b, 75)
        assert linked == (shared > 0.8 * n)
        assert jaccard_join.sketches_allow(jaccard_join.sketch(a), jaccard_join.sketch(b), 75) == linked


def test_first_window_after_texts_without_words(spark):
    ten = " ".join(VOCABULARY)
    five, eight = " ".join(VOCABULARY[:5]), " ".join(VOCABULARY[:8])
    table = lambda text: spark.createDataFrame([(0, None), (1, ""), (2, text), (3, text + " x")], "doc_id bigint, text string").coalesce(1)
    assert sequences.run_starts(np.array([0, 0, 7]), 5).tolist() == [True] * 3
    assert sequences.run_starts(np.array([0, 2, 9]), 5).tolist() == [False] * 2 + [True] * 3
    benchmark = spark.createDataFrame([(1, ten)], "item_id bigint, text string")
    hits = decontamination.benchmark_hits(table(ten), benchmark).collect()
    assert {r.doc_id: len(r.hit_words) for r in hits} == {0: 0, 1: 0, 2: 10, 3: 10}
    passages = substring_dedup.drop_repeated_passages(table(eight), length=8).collect()
    assert {r.doc_id: r.n_removed for r in passages} == {0: 0, 1: 0, 2: 0, 3: 8}
    size = len(eight.encode())
    found = suffix_dedup.drop_repeated_bytes(table(eight), length=size).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 0, 1: 0, 2: size, 3: size}
    twice = spark.createDataFrame([(0, None), (1, five), (2, five.replace(" ", "  "))], "doc_id bigint, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_groups(twice).collect()} == {0: 0, 1: 1, 2: 1}


def test_lines(docs, texts):
    got = {r.doc_id: (r.lines_removed, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[0] == (0, None) and got[2] == (0, texts[2]) and got[4] == (1, "") and got[7] == (1, "") and got[8][0] == 0
    assert got[10] == (1, texts[10].replace(texts[9].split("\n")[0] + "\n", ""))


def test_the_longer_line_decides_whether_near_copies_count(spark):
    line = "abcdefghijklmnopqrstuvwxyz0123"
    rows = [(0, line), (1, line[:-2]), (2, line[:-3]), (3, "#" + line[3:].upper()), (4, line[3:].upper())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.lines_removed for r in line_dedup.drop_repeated_lines(docs).collect()} == {0: 0, 1: 1, 2: 0, 3: 0, 4: 0}


def test_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    draw = random.Random(5)
    for _ in range(3000):
        a, b = ("".join(draw.choice("abc") for _ in range(draw.randrange(9))) for _ in "ab")
        assert [line_dedup.within(a, b, k) for k in range(4)] == [distance(a, b) <= k for k in range(4)]


def test_each_edit_flips_few_bits_of_a_line_sketch():
    draw = random.Random(4)
    for _ in range(300):
        a = "".join(draw.choice("abcde é") for _ in range(draw.randrange(30, 60)))
        b, edits = a, draw.randrange(4)
        for _ in range(edits):
            at = draw.randrange(len(b))
            b = b[:at] + draw.choice(["", "x", b[at] + "a"]) + b[at + 1 :]
        points = np.frombuffer(f"{a}\n{b}\n".encode("utf-32-le"), np.uint32)
        letters, pairs = line_dedup.sketches(points, np.array([0, len(a) + 1]), np.array([len(a), len(b)]))
        assert np.bitwise_count(letters[0] ^ letters[1]) <= 2 * edits
        assert np.bitwise_count(pairs[0] ^ pairs[1]) <= 4 * edits


def test_languages(spark, docs):
    draw = random.Random(7)
    kinds = {"aa": "ba be bi bo".split(), "bb": "ka ke ki ko".split()}
    text = lambda kind: " ".join("".join(draw.choices(kinds[kind], k=3)) for _ in range(80))
    labelled = spark.createDataFrame([(i, text(k), k) for i in range(20) for k in kinds], "doc_id bigint, text string, lang string")
    parser = language_id.fit(labelled)
    new = spark.createDataFrame([(0, text("aa")), (1, text("bb")), (2, None), (3, "12 !")], "doc_id bigint, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(new, parser).collect()}
    assert [found[i][0] for i in range(4)] == ["aa", "bb", "und", "und"] and all(0 <= s <= 1 for _, s in found.values())


def test_weak_credentials_need_their_complement():
    # All credentials here are made up for the test.
    def find(text):
        strong = secret_scan.strong_spans(text)
        return [secret_scan.KINDS[kind] for _, kind, _ in sorted(strong + secret_scan.linked_spans(text, strong))]

    secret = "Zx81kQ0pLm3nB7vC5xYt2Wq9"
    assert find(f"key {secret}") == [] and find("client_id: robot7") == []
    assert find(f"client_id: robot7 {secret} at https://db.example.org/x") == ["identifier", "opaque", "endpoint"]
    assert find(f"client_id: robot7\n\n{secret}") == []
    assert find("client_id: robot7\n" + "colour = blue\n" * 100 + secret) == ["identifier", "opaque"]
    assert find("password = 'hunter2hunter2'") == ["assign"] and find("token: short") == []


def test_quality_learns_from_both_views(spark):
    rows = [(i, prose(i, 40) if i % 2 else " | ".join("#$" * 9 for _ in range(20)), "good" if i % 2 else "bad", 10) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 120)], "doc_id bigint, quality int")
    classifier = quality.fit(docs, labels, "quality", metadata=("source", "n_chars"))
    scored = quality.score(docs, classifier, metadata=("source", "n_chars")).collect()
    assert all((r.quality_score > 0.5) == bool(r.doc_id % 2) for r in scored)


def test_quality_views_teach_each_other_and_odd_rows_get_scores(spark):
    """Few labels: texts of a topic never labelled are told apart by what the metadata taught about them."""
    def text(i):
        topic = "labelled" if i < 40 else "other"
        return " ".join(f"{topic}{'good' if i % 2 else 'bad'}{(i * k) % 7}" for k in range(1, 9))

    rows = [(i, text(i), "press" if i % 2 else "spam", 10, -1.0) for i in range(400)]
    odd = [(None, None, None, None, 0.0), (7, text(7), "press", 10, 0.0), (7, text(7), "press", 10, 0.0), (500, "", "press", 10, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, source string, n_chars bigint, Quality_Score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(7, 1), (7, None), (None, 0)], "doc_id bigint, quality int")
    classifier = quality.fit(docs, labels, "quality", metadata=("source", "n_chars"))
    found = quality.score(docs, classifier, metadata=("source", "n_chars"))
    assert found.columns == ["doc_id", "text", "source", "n_chars", "text_margin", "metadata_margin", "quality_score"]
    scored = found.collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.quality_score <= 1 for r in scored)
    assert len({r.quality_score for r in scored if r.doc_id == 7}) == 1
    alone = quality.fit(docs, labels, "quality", metadata=("source", "n_chars"), rounds=1)
    untaught = {r.doc_id: r.text_margin for r in quality.score(docs, alone, metadata=("source", "n_chars")).collect()}
    unseen = [r for r in scored if r.doc_id is not None and 40 <= r.doc_id < 400]
    assert all((r.text_margin > 0) == bool(r.doc_id % 2) for r in unseen)
    assert len({round(untaught[r.doc_id], 9) for r in unseen if r.doc_id % 2}) < len(unseen) / 2


def test_learning_without_labels(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string")).withColumn("n_chars", F.length("text"))
    found = language_id.identify(unlabelled, language_id.fit(unlabelled)).collect()
    assert len(found) == docs.count() and {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    kept = corpus_pipeline.in_known_language(spark, unlabelled, "")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {0, 1, 2}
    for n, chance in ((0, 0.5), (3, 0.8)):
        labels = spark.createDataFrame([(i, 1) for i in range(n)], "doc_id bigint, quality int")
        scored = quality.score(docs, quality.fit(docs, labels, "quality", metadata=("lang",)), metadata=("lang",)).collect()
        assert len(scored) == docs.count() and all(abs(r.quality_score - chance) < 1e-9 for r in scored)


def test_empty_tables(docs):
    none = docs.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("quality"))
    for found in (suffix_dedup.drop_repeated_bytes(none), substring_dedup.drop_repeated_passages(none), jaccard_join.similar_groups(none),
                  line_dedup.drop_repeated_lines(none), secret_scan.find_secrets(none), bpe.encode(none, TOKENIZER),
                  language_id.identify(none, language_id.fit(none)),
                  quality.score(none, quality.fit(none, labels, "quality", metadata=("lang",)), metadata=("lang",))):
        assert found.count() == 0
