"""Find the licences that texts name, quote or link to, with ordered signature rules."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gaugeworks.llm.license_rules import rules
from gaugeworks.llm.sequences import ALPHANUMERIC, LOWER_ASCII, append_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_WORDS = np.where(ALPHANUMERIC[LOWER_ASCII], LOWER_ASCII, 32).astype(np.uint8).tobytes()

Found = tuple[int, int, int, int]  # start, end, priority and number of the rule


def outermost(found: list[Found]) -> list[Found]:
    """Drop every detection that lies inside one of a higher priority, or of the same priority and no shorter.

    Priority 0 is never dropped. Of equal spans with equal priority the rule that comes first stays.
    """
    kept: list[Found] = []
    for priority, group in groupby(sorted(found, key=lambda f: (f[2], f[0], -f[1], f[3])), key=lambda f: f[2]):
        kept.sort()
        starts = [f[0] for f in kept]
        reach = np.maximum.accumulate([f[1] for f in kept]) if kept else []
        last = -1
        for f in group:
            before = bisect_right(starts, f[0])
            if priority and (last >= f[1] or before and reach[before - 1] >= f[1]):
                continue
            last = max(last, f[1])
            kept.append(f)
    return sorted(kept)


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] | None = None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``licenses`` and ``license_score``.

    ``licenses`` lists the detections by place: label, form (``phrase``,
    ``tag``, ``text``, ``grant`` or ``name``), start and end in characters
    (end exclusive), and the number of the first word. ``license_score`` is the
    confidence of the strongest form found, from 0 to 1.

    ``phrases`` maps phrases of lower-case words to labels. Each of their places
    is reported, whatever else is found there. A rule runs only on texts that
    hold its keyword. Null and empty texts have no words and no licence; a
    column of ``docs`` that has the name of a new column gives way to it.
    """
    phrases = dict(phrases or {})

    def run(column: pa.Array) -> list[pa.Array]:
        table = rules()
        gates = {k: list(v) for k, v in groupby(sorted(range(len(table)), key=lambda i: table[i].keyword), key=lambda i: table[i].keyword)}
        own = [(label, re.compile(f"(?= {re.escape(phrase)} )".encode()), len(phrase.encode()) + 1) for phrase, label in phrases.items()]
        counts, rows, scores = [], [], []
        for value in column.to_pylist():
            split = (value or "").encode().translate(_TO_WORDS).split()
            words = b" " + b" ".join(split) + b" "
            found = [(m.start(), m.start() + size, 0, i) for i, (_, pattern, size) in enumerate(own) for m in pattern.finditer(words)]
            for keyword, members in gates.items():
                if keyword in words:
                    found += [(*m.span(), table[i].priority, i) for i in members for m in table[i].pattern.finditer(words)]
            spans, best = [], 0.0
            if found:
                gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
                places = [m.span() for m in WORD.finditer(value)]
                for start, end, priority, rule in outermost(found):
                    first, last = np.searchsorted(gaps, [start, end])
                    label, form, sure = (table[rule].label, table[rule].form, table[rule].confidence) if priority else (own[rule][0], "phrase", 0.9)
                    spans.append({"label": label, "form": form, "start": places[first][0], "end": places[last - 1][1], "word": int(first)})
                    best = max(best, sure)
            counts.append(len(split))
            rows.append(spans)
            scores.append(best)
        span = pa.struct([("label", pa.string()), ("form", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("word", pa.int64())])
        return [pa.array(counts, pa.int64()), pa.array(rows, pa.list_(span)), pa.array(scores, pa.float64())]

    span = (T.StructType().add("label", "string").add("form", "string").add("start", "integer").add("end", "integer")
            .add("word", "long"))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("licenses", T.ArrayType(span)), T.StructField("license_score", T.DoubleType())]
    return append_columns(docs, text, fields, run, keep_text)
