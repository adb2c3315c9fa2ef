"""Remove long byte strings that occur more than once, found with suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.repeated_windows import Windows, repeated_windows
from gaugeworks.llm.sequences import BYTE_CODES, Texts

SPAN_BYTES = 400


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks by several keys, the first counting most."""
    rank = np.unique(keys[0], return_inverse=True)[1]
    for key in keys[1:]:
        below = np.unique(key, return_inverse=True)[1]
        rank = np.unique(rank * (below.max() + 1) + below, return_inverse=True)[1]
    return rank


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in order of their first ``depth`` symbols at least, by two-stage sorting.

    Only suffixes whose first symbol does not exceed the next are sorted
    directly: by the symbols up to the next such suffix, then by doubling over
    these ranks. Each other suffix is larger than the one after it, so one scan
    of the buckets in ascending order puts it in its place.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    after = np.append(symbols[1:], -1)
    direct = symbols <= after
    at = np.flatnonzero(direct)
    order = at
    if len(at):
        steps = np.append(at[1:], n) - at
        marked = np.append(symbols.astype(np.int64) * 2 + direct + 1, np.zeros(int(steps.max()) + 6, np.int64))
        keys = []
        for begin in range(0, int(steps.max()) + 1, 6):
            key = np.zeros(len(at), np.int64)
            for i in range(begin, begin + 6):
                key = key << 10 | np.where(i <= steps, marked[at + np.minimum(i, steps)], 0)
            keys.append(key)
        rank, reach = _ranks(*keys), 1
        while reach < depth and rank.max() < len(at) - 1:
            later = np.zeros(len(at), np.int64)
            later[:-reach] = rank[reach:] + 1
            rank = _ranks(rank * (len(at) + 1) + later)
            reach *= 2
        order = at[np.argsort(rank, kind="stable")]
    size = int(symbols.max()) + 1
    placed = np.split(order, np.searchsorted(symbols[order], np.arange(1, size)))
    induced: list[list[np.ndarray]] = [[] for _ in range(size)]
    if not direct[-1]:
        induced[symbols[-1]].append(np.array([n - 1]))
    buckets = []
    for symbol in range(size):
        bucket = np.concatenate([*induced[symbol], placed[symbol]])
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~direct[before]]
        if len(before):
            into = symbols[before]
            before = before[np.argsort(into, kind="stable")]
            ends = np.cumsum(np.bincount(into, minlength=size))
            for other in np.unique(into):
                induced[other].append(before[ends[other - 1] if other else 0 : ends[other]])
    return np.concatenate(buckets)


def shared_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` has its first ``length`` bytes in common with the next one."""
    wide = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    alike = np.arange(len(order) - 1)
    for i in [*range(0, length - 8, 8), length - 8]:
        alike = alike[wide[order[alike] + i] == wide[order[alike + 1] + i]]
    same = np.zeros(max(0, len(order) - 1), bool)
    same[alike] = True
    return same


def windows_in_common(runs: list[bytes], length: int = SPAN_BYTES) -> list[np.ndarray]:
    """For each run of bytes, which of its strings of ``length`` bytes start anywhere else in the runs too."""
    sizes = np.array([len(r) for r in runs])
    first = np.cumsum([0, *(sizes + 1)])
    data = np.frombuffer(b"\0".join([*runs, b""]), np.uint8)
    symbols = data.astype(np.int64) + 1
    symbols[first[1:] - 1] = 0
    room = np.repeat(first[1:] - 1, sizes + 1) - np.arange(len(data))
    order = suffix_array(symbols, length)
    order = order[room[order] >= length]
    found = np.zeros(len(data), bool)
    if len(order) > 1:
        same = shared_prefixes(data, order, length)
        found[order[:-1][same]] = True
        found[order[1:][same]] = True
    return [found[a : a + n - length + 1] for a, n in zip(first, sizes)]


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = Texts.of(column)
    return BYTE_CODES[texts.data], texts.offsets, texts.data


def drop_repeated_bytes(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = SPAN_BYTES) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, its UTF-8 bytes without repeated strings.

    Every byte goes that is part of a string of ``length`` bytes that also
    starts elsewhere, in the same or another text; all copies go. ``n_spans``
    counts maximal removed stretches. ``length`` is 16 or more. Null counts as
    the empty text. Rows that share key and text count as one document.
    """
    doc = F.xxhash64(F.col(key), F.col(text))
    slim = docs.select(F.col(key).alias("id"), doc.alias("doc"), F.col(text).alias("content"))
    kind = Windows(_bytes, length, length // 4)
    spans = repeated_windows(slim, kind, lambda runs: windows_in_common(runs, length), keep_first=False)

    def run(batches):
        for batch in batches:
            rows = []
            for value, some in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = np.frombuffer((value or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                if some:
                    np.add.at(edges, [s["start"] for s in some], 1)
                    np.add.at(edges, [s["last"] + length for s in some], -1)
                gone = np.cumsum(edges[:-1]) > 0
                begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), begins, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()]))],
                [key, "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema[key].dataType.simpleString()
    return slim.join(spans, "doc", "left").select("id", "content", "spans").mapInArrow(
        run, f"`{key}` {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
