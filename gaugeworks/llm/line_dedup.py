"""Remove lines that nearly repeat an earlier line of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm.sequences import RunHashes, list_array, mix, slices
from gaugeworks.session import dropping_shuffles

DISTANCE = 2
SHORTEST = 30
"""Characters that the longer of two near copies has at least; shorter lines must be equal."""


def within(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of two texts is ``most`` at the utmost.

    Only the diagonals up to ``most`` from the main one are kept, each row of
    them as the bits of one integer: bit k of ``reach[e]`` says that diagonal
    k - ``most`` can be held with e edits.
    """
    if abs(len(a) - len(b)) > most:
        return False
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    a, b = a[head:], b[head:]
    tail = 0
    while tail < min(len(a), len(b)) and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if not a or not b:
        return max(len(a), len(b)) <= most
    width = 2 * most + 1
    every = (1 << width) - 1
    where: dict[str, int] = {}
    for j, c in enumerate(b):
        where[c] = where.get(c, 0) | 1 << (j + most + 1)
    # Bit k of a row stands for the column i + k - most after i characters of a.
    reach = [(((1 << (e + 1)) - 1) << most) & every for e in range(most + 1)]
    inside = lambda i: every & ~((1 << max(0, most - i)) - 1)
    for i, c in enumerate(a, 1):
        same = (where.get(c, 0) >> i) & every
        last, ok = 0, inside(i)
        row = []
        for e in range(most + 1):
            now = reach[e] & same
            if e:
                now |= reach[e - 1] | reach[e - 1] >> 1 | last << 1
            now &= ok
            row.append(now)
            last = now
        reach = row
        if not reach[most]:
            return False
    return bool(reach[most] >> (len(b) - len(a) + most) & 1)


def _segment(length: np.ndarray, i: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment i of ``distance`` + 1 even ones; the longer ones stand last."""
    parts = distance + 1
    short, longer = length // parts, length % parts
    return short * i + np.maximum(0, i - (parts - longer)), short + (i >= parts - longer)


def segment_keys(hashes: RunHashes, start: np.ndarray, length: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Per line: keys of its segments, and keys of its substrings that could be a segment of a near copy.

    Two lines within ``distance`` edits share one of the ``distance`` + 1
    segments of the shorter line. It stands in the longer line where the edits
    before and after it allow, which leaves a few places for each length.
    """
    def key(at: np.ndarray, size: np.ndarray, whole: np.ndarray, i: int) -> np.ndarray:
        return mix(hashes.of(at, size) + whole.astype(np.uint64) * np.uint64(64) + np.uint64(i))

    own, sought = [], []
    for i in range(distance + 1):
        at, size = _segment(length, i, distance)
        own.append(key(start + at, size, length, i))
        for less in range(distance + 1):
            at, size = _segment(length - less, i, distance)
            after = distance - i
            for shift in range(max(-i, less - after), min(i, less + after) + 1):
                place = np.clip(at + shift, 0, length - size)
                sought.append(key(start + place, size, length - less, i))
    return np.stack(own, axis=1), np.stack(sought, axis=1)


def sketches(points: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sketches of each line, of its characters and of its pairs of neighbouring characters.

    The first counts characters in 32 bins, modulo four and in Gray code, so
    that one more or less in a bin flips one bit: an edit flips two at most.
    The second flips a bit for each pair: an edit flips four at most. Lines are
    not empty, and each follows a line break.
    """
    first = np.cumsum(length) - length
    at = np.arange(int(length.sum())) + np.repeat(start - first, length)
    codes = points.astype(np.uint64)
    bins = (mix(codes + np.uint64(77)) >> np.uint64(59)).astype(np.int64)[at] + np.repeat(np.arange(len(start)) * 32, length)
    counts = np.bincount(bins, minlength=32 * len(start)).reshape(-1, 32).astype(np.uint64) & np.uint64(3)
    letters = np.bitwise_or.reduce((counts ^ counts >> np.uint64(1)) << np.arange(0, 64, 2, dtype=np.uint64), axis=1)
    flips = np.uint64(1) << (mix(np.roll(codes, 1) * np.uint64(1 << 21) + codes) >> np.uint64(58))
    return letters, np.bitwise_xor.reduceat(flips[at], first)


def _alike(a: str, b: str, distance: int) -> Column:
    """Whether two structs of sketches are so close that their lines can be within ``distance`` edits."""
    apart = lambda name: F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}")))
    return (apart("letters") <= 2 * distance) & (apart("pairs") <= 4 * distance)


def _lines(docs: DataFrame, distance: int | None) -> DataFrame:
    """Every line that is not blank: a hash ``line`` of it, its document and number; with ``distance`` also its sketches and keys."""
    keyed = ", sketch struct<letters:bigint,pairs:bigint>, own array<bigint>, sought array<bigint>" if distance is not None else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 2)):
            column = pc.fill_null(batch.column(2).cast(pa.large_string()), "")
            points = np.frombuffer("\n".join([*column.to_pylist(), ""]).encode("utf-32-le"), np.uint32)
            ends = np.flatnonzero(points == 10)
            start = np.concatenate([[0], ends[:-1] + 1])
            last = np.cumsum(np.asarray(pc.utf8_length(column)) + 1) - 1
            doc = np.searchsorted(last, ends)
            number = np.arange(len(ends)) - np.searchsorted(doc, doc)
            ink = np.concatenate([[0], np.cumsum(points > 32)])
            some = ink[ends] > ink[start]
            start, length, doc, number = start[some], (ends - start)[some], doc[some], number[some]
            hashes = RunHashes(mix(points.astype(np.uint64) + np.uint64(1)))
            columns = [hashes.of(start, length).view(np.int64), *(batch.column(i).take(pa.array(doc)) for i in (0, 1)),
                       pa.array(number, pa.int32())]
            if distance is not None:
                near = length >= max(SHORTEST - distance, 2 * distance)
                first = np.concatenate([[0], np.cumsum(near)])
                sketch = np.zeros((2, len(start)), np.uint64)
                sketch[:, near] = sketches(points, start[near], length[near])
                columns.append(pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in sketch], ["letters", "pairs"]))
                for keys in segment_keys(hashes, start[near], length[near], distance):
                    columns.append(list_array(first * keys.shape[1], keys.ravel().view(np.int64), pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                             ["line", "id", "doc", "number", "sketch", "own", "sought"][: len(columns)])

    return docs.mapInArrow(run, f"line bigint, id {docs.schema['id'].dataType.simpleString()}, doc bigint, number int{keyed}")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _picked(text: pd.Series, numbers: pd.Series) -> pd.Series:
    return pd.Series([[lines[i] for i in some] for lines, some in zip(text.str.split("\n"), numbers)])


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, numbers: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers."""
    kept = []
    for value, some in zip(text, numbers):
        if value is not None and some is not None and len(some):
            gone = set(some)
            value = "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)
        kept.append(value)
    return pd.Series(kept, dtype=object)


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", distance: int = DISTANCE) -> DataFrame:
    """``docs`` with shortened texts and ``lines_removed``, how many lines each lost.

    A line goes if an earlier one, by ``key`` and then by place, is equal or, where
    the longer of the two has ``SHORTEST`` characters or more, at most
    ``distance`` edits away. Two shorter lines must be equal. Lines are
    judged on the input, also against lines that go themselves. Blank lines
    stay. Rows that share key and text count as one document and lose the same
    lines. Null texts stay null; a null key comes first. An input column named
    ``lines_removed`` gives way.

    Equal lines are combined before anything is compared. Lines that share a
    segment and have nearly the same characters and pairs of them are candidates; the edit
    distance decides.
    """
    doc = F.xxhash64(F.col(key), F.col(text))
    slim = docs.select(F.col(key).alias("id"), doc.alias("doc"), F.col(text).alias("text"))
    place = F.struct("id", "doc", "number")
    with dropping_shuffles(docs.sparkSession):
        first = _lines(slim, distance).groupBy("line").agg(F.min(F.struct("id", "doc", "number", "sketch", "own", "sought")).alias("at"))
        own = first.select(F.explode("at.own").alias("segment"), F.col("line").alias("a"), F.col("at.sketch").alias("sketch_a"))
        sought = first.select(F.explode("at.sought").alias("segment"), F.col("line").alias("b"), F.col("at.sketch").alias("sketch_b"))
        alike = (F.col("a") != F.col("b")) & _alike("sketch_a", "sketch_b", distance)
        pairs = own.join(sought, "segment").where(alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = pairs.checkpoint()

    known = _lines(slim, None).groupBy("line").agg(F.min(place).alias("at"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(known, "line")
    lines = wanted.groupBy(F.col("at.doc").alias("doc_")).agg(F.collect_list(F.struct("at.number", "line")).alias("lines"))
    # With the same columns as below, so that both joins share one shuffle of the texts.
    whole = docs.drop("lines_removed").withColumn("doc_", doc)
    picked = (whole.select(key, text, "doc_").join(lines, "doc_").dropDuplicates(["doc_"])
              .select(F.col(key).alias("id"), F.col("doc_").alias("doc"),
                      F.explode(F.arrays_zip("lines", _picked(text, "lines.number").alias("value"))).alias("x"))
              .select("x.lines.line", F.struct("id", "doc", "x.lines.number").alias("at"), "x.value"))
    side = lambda name: picked.select(F.col("line").alias(name), F.struct("at", "value").alias(f"line_{name}"))

    @F.pandas_udf(T.BooleanType())
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([max(len(x), len(y)) >= SHORTEST and within(x, y, distance) for x, y in zip(a, b)], dtype=bool)

    copies = (pairs.join(side("a"), "a").join(side("b"), "b").where(near("line_a.value", "line_b.value"))
              .select(F.greatest("line_a.at", "line_b.at").alias("at")).select("at.doc", "at.number"))

    repeats = (_lines(slim, None).join(known, "line").where((F.col("doc") != F.col("at.doc")) | (F.col("number") != F.col("at.number")))
               .select("doc", "number"))
    gone = repeats.unionByName(copies).groupBy("doc").agg(F.collect_set("number").alias("_gone"))
    names = [c for c in docs.columns if c.lower() != "lines_removed"]
    return (whole.join(gone.withColumnRenamed("doc", "doc_"), "doc_", "left")
            .select(*(_without(text, "_gone").alias(c) if c == text else F.col(f"`{c}`") for c in names),
                    F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed")))
