"""Vectorised hashing of byte and word sequences in Arrow string columns.

Texts are handled as UTF-8 bytes. Hashes are polynomial over the 64-bit
integers, read off prefix sums, so every run of a sequence costs the same
whatever its length, and equal runs hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 18
"""Text handled at once inside a task; a single longer text is handled alone."""

_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = np.uint64(28)
_POSITION = np.uint64((1 << 28) - 1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
"""Lower-cased bytes of words made of digits, letters and everything beyond ASCII."""


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full((2, size), 1, np.uint64)
        steps[0, 1:] = _BASE
        steps[1, 1:] = pow(_BASE, -1, 1 << 64)
        _powers, _inverses = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers, _inverses


class RunHashes:
    """Hashes of any run of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        powers, self._inverse = _grown(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self._inverse[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of the run of ``length`` codes from every start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length : length + n] - self.sums[:n]) * self._inverse[:n])


@dataclass
class Texts:
    """Bytes of several texts in a row; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Null counts as the empty text."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])


@dataclass
class Words:
    """Words of several texts in a row; text i has the words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray


def words(texts: Texts, in_word: np.ndarray) -> Words:
    """Maximal runs of bytes that the table ``in_word`` marks, each with a hash as its code."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = in_word[texts.data]
    here = inside[1:-1]
    opens, closes = here & ~inside[:-2], here & ~inside[2:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(here))]
    opens[edges] = here[edges]
    closes[edges - 1] = here[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = RunHashes(BYTE_CODES[texts.data]).of(starts, ends - starts)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), codes)


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Which starts have a run of ``length`` items within one text, given each text's first item."""
    n = max(0, int(first[-1]) - length + 1)
    ok = np.ones(n + length, bool)
    for back in range(1, length):
        at = first[1:] - back
        ok[at[at >= 0]] = False
    return ok[:n] if length > 1 else np.ones(n, bool)


def minimum_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` neighbouring hashes, the position of its least hash, the first of equals."""
    least = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    return (least & _POSITION).astype(np.int64)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``SLICE_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def append_columns(docs: DataFrame, text: str, fields: list[T.StructField],
                   compute: Callable[[pa.Array], list[pa.Array]], keep_text: bool = True) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes from each slice of its text column.

    A column of ``docs`` that has the name of a new column gives way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema if f.name.lower() not in new and (keep_text or f.name != text)]
    names = [f.name for f in kept]
    sent = docs.select(*(f"`{n}`" for n in names), *([] if text in names else [f"`{text}`"]))
    at = sent.columns.index(text)
    out = [*names, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], *compute(part.column(at))], out)

    return sent.mapInArrow(run, T.StructType([*kept, *fields]))


def list_array(first: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Arrow lists: row i holds ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))
