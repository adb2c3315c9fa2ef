"""Find windows of a fixed length that occur more than once in a corpus.

A window's anchor is its least gram, by hash. Equal windows have equal anchors
at the same place, so only windows with a common anchor need comparing.
Neighbouring windows mostly share their anchor; they are handled together, as
one run. Runs that are equal as a whole are combined first, and what is left is
dealt to small shards, in which an operator's own method compares the content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.sequences import RunHashes, minimum_positions, mix, run_starts, slices

SHARD_ITEMS = 1 << 20
"""Items, bytes or words, that a shard holds on average."""
CROWD = 50
"""Different runs with one anchor from which on their windows are compared singly, dealt by content."""


@dataclass(frozen=True)
class Windows:
    """``codes`` turns texts into one row of 64-bit codes and where each text begins; ``content`` are the items themselves."""

    codes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
    length: int
    gram: int


def _runs(docs: DataFrame, kind: Windows) -> DataFrame:
    """Runs of windows that share an anchor: hashes of anchor and run, and where they are in the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, 2)):
            codes, first, _ = kind.codes(part.column(2))
            starts = np.flatnonzero(run_starts(first, kind.length))
            if not len(starts):
                continue
            hashes = RunHashes(codes)
            grams = hashes.every(kind.gram)
            anchor = minimum_positions(grams, kind.length - kind.gram + 1)[starts]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
            count = np.diff(np.append(new, len(starts)))
            begin, anchor = starts[new], anchor[new]
            whole = mix(hashes.of(begin, count + kind.length - 1) + (anchor - begin).astype(np.uint64))
            doc = np.searchsorted(first, begin, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[anchor].view(np.int64)), pa.array(whole.view(np.int64)),
                 *(part.column(i).take(pa.array(doc)) for i in (0, 1)), pa.array(anchor - first[doc], pa.int32()),
                 pa.array(anchor - begin, pa.int32()), pa.array(count, pa.int32())],
                ["anchor", "run", "id", "doc", "at", "before", "windows"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"anchor bigint, run bigint, id {id_type}, doc bigint, at int, before int, windows int")


def spans_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def repeated_windows(docs: DataFrame, kind: Windows, compare: Callable[[list[np.ndarray]], list[np.ndarray]],
                     keep_first: bool) -> DataFrame:
    """Per document of ``docs`` (``id``, ``doc``, ``content``) with repeated windows: ``doc`` and ``spans``, their first and last start.

    ``compare`` takes the contents of runs, in order of id and place, and tells
    for each which of its windows also occur in another run of the list or, with
    ``keep_first``, in an earlier one. With ``keep_first`` the first occurrence
    of a window does not count as repeated.
    """
    runs = _runs(docs, kind)
    common = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    kept = runs.join(common, "anchor").checkpoint()
    place = F.struct("id", "doc", "at")
    variants = kept.groupBy("anchor", "run").agg(F.min(place).alias("first"), F.count("*").alias("copies"),
                                                 F.max("before").alias("before"), F.max("windows").alias("windows"))
    crowds = variants.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum(F.col("windows") + kind.length).alias("items"))
    open_runs = variants.join(crowds.where("variants > 1"), "anchor").checkpoint()
    copies = kept.join(variants.where("copies > 1").select("anchor", "run", F.col("first").alias("f")), ["anchor", "run"])
    if keep_first:
        copies = copies.where((F.col("doc") != F.col("f.doc")) | (F.col("at") != F.col("f.at")))
    begin = F.col("at") - F.col("before")
    whole = copies.select("doc", begin.alias("start"), (begin + F.col("windows") - 1).alias("last"))

    total = open_runs.where(F.col("variants") <= CROWD).agg(F.sum(F.col("windows") + kind.length)).first()[0] or 0
    shards = int(total) // SHARD_ITEMS + 1
    wanted = open_runs.groupBy("first.doc").agg(F.collect_list(F.struct(
        F.when(F.col("variants") <= CROWD, F.pmod("anchor", F.lit(shards))).otherwise(-1).alias("shard"),
        "first.at", "before", "windows")).alias("runs"))
    # Joined before repeated rows go, so that all readers of the texts share one shuffle of them.
    texts = docs.join(wanted, "doc").dropDuplicates(["doc"]).select("id", "doc", "content", "runs")
    found = _shared(texts, kind, compare).unionByName(_crowded(texts, kind, keep_first))
    return whole.unionByName(found).groupBy("doc").agg(F.collect_list(F.struct("start", "last")).alias("spans"))


def _each_run(batches: Iterator[pa.RecordBatch], kind: Windows, crowded: bool) -> Iterator[tuple]:
    """Per slice of documents: its batch, codes, items, and of each run in or out of a shard: document, shard, begin, at, windows."""
    for part in (part for batch in batches for part in slices(batch, 2)):
        codes, first, content = kind.codes(part.column(2))
        runs = part.column(3).flatten()
        doc = np.repeat(np.arange(part.num_rows), part.column(3).value_lengths().to_numpy())
        shard, at, before, windows = (runs.field(i).to_numpy() for i in range(4))
        some = (shard < 0) == crowded
        doc, at = doc[some], at[some].astype(np.int64)
        yield part, codes, content, doc, shard[some], first[doc] + at - before[some], first[doc], windows[some].astype(np.int64)


def _shared(texts: DataFrame, kind: Windows, compare: Callable) -> DataFrame:
    """Spans that the runs of a shard have in common."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, content, doc, shard, begin, first, windows in _each_run(batches, kind, False):
            items = [content[a : a + n + kind.length - 1].tobytes() for a, n in zip(begin, windows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int64)), *(part.column(i).take(pa.array(doc)) for i in (0, 1)),
                 pa.array(begin - first, pa.int32()), pa.array(items, pa.binary())], ["shard", "id", "doc", "start", "items"])

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("doc", "ascending"), ("start", "ascending")])
        flags = compare(table.column("items").to_pylist())
        spans = [spans_of(f) for f in flags]
        counts = [len(a) for a, _ in spans]
        rows = np.repeat(np.arange(len(spans)), counts)
        start = table.column("start").to_numpy()[rows]
        join = lambda k: np.concatenate([np.zeros(0, np.int64), *(s[k] for s in spans)])
        return pa.table({"doc": table.column("doc").take(pa.array(rows)), "start": pa.array(start + join(0), pa.int32()),
                         "last": pa.array(start + join(1) - 1, pa.int32())})

    id_type = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(cut, f"shard bigint, id {id_type}, doc bigint, start int, items binary")
    return pieces.groupBy("shard").applyInArrow(match, "doc bigint, start int, last int")


def _crowded(texts: DataFrame, kind: Windows, keep_first: bool) -> DataFrame:
    """Spans of one window each, for runs whose anchor too many different ones share."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes, _, doc, _, begin, first, windows in _each_run(batches, kind, True):
            if len(doc):
                every = np.repeat(begin, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                hashes = RunHashes(codes).of(every, kind.length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), *(part.column(i).take(pa.array(np.repeat(doc, windows))) for i in (0, 1)),
                     pa.array(every - np.repeat(first, windows), pa.int32())], ["window", "id", "doc", "start"])

    id_type = texts.schema["id"].dataType.simpleString()
    windows = texts.mapInArrow(single, f"window bigint, id {id_type}, doc bigint, start int")
    again = (windows.groupBy("window").agg(F.min(F.struct("id", "doc", "start")).alias("f"), F.count("*").alias("n")).where("n > 1"))
    found = windows.join(again, "window")
    if keep_first:
        found = found.where((F.col("doc") != F.col("f.doc")) | (F.col("start") != F.col("f.start")))
    return found.select("doc", "start", F.col("start").alias("last"))
