"""Find benchmark passages in training documents by winnowed fingerprints."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm.sequences import (ALPHANUMERIC, LOWER_ASCII, RunHashes, Texts, Words, append_columns, list_array,
                                      minimum_positions, run_starts, words)

GRAM_WORDS = 5
BLOCK_BYTES = 16 << 20
"""Benchmark text whose fingerprints are sent to the executors at once."""


def _words(column: pa.Array) -> Words:
    texts = Texts.of(column)
    return words(Texts(LOWER_ASCII[texts.data], texts.offsets), ALPHANUMERIC)


def _winnowed(hashes: RunHashes, first: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the least gram of every span of ``span`` words within one text."""
    gram = min(GRAM_WORDS, span)
    starts = np.flatnonzero(run_starts(first, span))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    grams = hashes.every(gram)
    at = np.unique(minimum_positions(grams, span - gram + 1)[starts])
    return at, grams[at]


def _index(ids: np.ndarray, texts: pa.Array, span: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By window length: fingerprints, and hashes of all windows with the item of each, both sorted.

    Items shorter than ``span`` words are one window of their own length.
    """
    found = _words(texts)
    counts = np.diff(found.first)
    by_length = defaultdict(list)
    for i in np.flatnonzero(counts):
        by_length[min(span, int(counts[i]))].append(i)
    index = {}
    for length, items in by_length.items():
        codes = [found.codes[found.first[i] : found.first[i + 1]] for i in items]
        first = np.cumsum([0, *map(len, codes)])
        hashes = RunHashes(np.concatenate(codes))
        starts = np.flatnonzero(run_starts(first, length))
        windows = hashes.every(length)[starts]
        owner = ids[np.array(items)[np.searchsorted(first, starts, "right") - 1]]
        order = np.argsort(windows, kind="stable")
        index[length] = np.unique(_winnowed(hashes, first, length)[1]), windows[order], owner[order]
    return index


def _isin(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _hits(index: dict, column: pa.Array) -> list[pa.Array]:
    found = _words(column)
    hashes = RunHashes(found.codes)
    hit = np.zeros(len(found.codes) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for length, (fingerprints, windows, owner) in index.items():
        at, grams = _winnowed(hashes, found.first, length)
        at = at[_isin(grams, fingerprints)]
        width = length - min(GRAM_WORDS, length) + 1
        around = np.unique((at[:, None] - np.arange(width)).ravel())  # all windows that hold the shared gram
        valid = run_starts(found.first, length)
        around = around[(around >= 0) & (around < len(valid))]
        around = around[valid[around]]
        here = hashes.of(around, length)
        low, high = np.searchsorted(windows, here), np.searchsorted(windows, here, "right")
        same = high > low
        np.add.at(hit, around[same], 1)
        np.add.at(hit, around[same] + length, -1)
        n = (high - low)[same]
        entry = np.repeat(low[same], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        text = np.searchsorted(found.first, np.repeat(around[same], n), "right") - 1
        pairs.append(np.stack([text, owner[entry]], axis=1))
    places = np.flatnonzero(np.cumsum(hit)[:-1])
    pairs = np.unique(np.concatenate(pairs), axis=0)
    rows = np.arange(len(column) + 1)
    first = np.searchsorted(places, found.first)
    inside = places - np.repeat(found.first[:-1], np.diff(first))
    return [pa.array(np.diff(found.first), pa.int64()), list_array(first, inside, pa.int32()),
            list_array(np.searchsorted(pairs[:, 0], rows), pairs[:, 1], pa.int64())]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", span: int = 10, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` and ``hit_items``: the benchmark passages that each text repeats.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A text is hit where ``span`` consecutive words of an item occur in it; an
    item of fewer words counts as a whole. ``hit_words`` lists the positions of
    all words inside such occurrences, ``hit_items`` the items, each once.

    Of every ``span`` words only the gram with the least hash is compared, which
    finds every shared span; hits are then extended to full windows. Benchmark
    text goes to the executors in blocks of ``BLOCK_BYTES``, so that its size is
    bounded; the documents are read once for each block, and there is one unless
    the benchmark is very large.

    Null and empty texts have no words and no hits. Items without id or words
    are never found. Repeated rows get the same result each.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_words", T.ArrayType(T.IntegerType())),
              T.StructField("hit_items", T.ArrayType(T.LongType()))]
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    marked = docs if blocks == 1 else docs.withColumn("_row", F.monotonically_increasing_id())
    parts = []
    for block in range(blocks):
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        table = own.toArrow().combine_chunks()
        column = table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string())
        index = _index(table.column("id").to_numpy(), column, span)
        parts.append(append_columns(marked, text, fields, lambda c, index=index: _hits(index, c), keep_text))
    if blocks == 1:
        return parts[0]
    return _merged(parts)


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One row per document from the rows that each benchmark block gave it."""
    hits = ["hit_words", "hit_items"]
    found = parts[0].select("_row", *hits)
    for part in parts[1:]:
        found = found.unionByName(part.select("_row", *hits))
    found = found.where(F.size("hit_items") > 0).groupBy("_row").agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in hits))
    whole = parts[0].drop(*hits).join(found, "_row", "left").drop("_row")
    return whole.withColumns({"hit_words": F.coalesce("hit_words", F.array().cast("array<int>")),
                              "hit_items": F.coalesce("hit_items", F.array().cast("array<bigint>"))})
