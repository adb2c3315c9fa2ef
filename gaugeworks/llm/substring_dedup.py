"""Remove passages that repeat earlier text, found with suffix automata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.repeated_windows import Windows, repeated_windows
from gaugeworks.llm.sequences import NOT_SPACE, Texts, words

SPAN_WORDS = 20


class SuffixAutomaton:
    """Reads exactly the substrings of all sequences that were added."""

    def __init__(self):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, codes: list[int]) -> None:
        step, link, length = self.step, self.link, self.length
        last = 0
        for code in codes:
            target = step[last].get(code)
            if target is not None and length[target] == length[last] + 1:
                last = target
                continue
            if target is None:
                new, state = len(step), last
                step.append({})
                length.append(length[last] + 1)
                link.append(0)
                while state >= 0 and code not in step[state]:
                    step[state][code] = new
                    state = link[state]
                link[new] = self._exact(state, code) if state >= 0 else 0
                last = new
            else:
                last = self._exact(last, code)

    def _exact(self, state: int, code: int) -> int:
        """The state after ``code`` that stands for no longer string than the one that led to ``state``."""
        step, link, length = self.step, self.link, self.length
        target = step[state][code]
        if length[target] == length[state] + 1:
            return target
        copy = len(step)
        step.append(dict(step[target]))
        length.append(length[state] + 1)
        link.append(link[target])
        link[target] = copy
        while state >= 0 and step[state].get(code) == target:
            step[state][code] = copy
            state = link[state]
        return copy

    def matches(self, codes: list[int]) -> list[int]:
        """For each place, how many items up to and with it are a substring at most."""
        step, link, length = self.step, self.link, self.length
        state, size, found = 0, 0, []
        for code in codes:
            while state and code not in step[state]:
                state = link[state]
                size = length[state]
            if code in step[state]:
                state = step[state][code]
                size += 1
            found.append(size)
        return found


def windows_seen_before(runs: list[bytes], length: int = SPAN_WORDS) -> list[np.ndarray]:
    """For each run of 64-bit word codes, which of its windows of ``length`` words an earlier run has."""
    automaton, found = SuffixAutomaton(), []
    for run in runs:
        codes = np.frombuffer(run, np.uint64).tolist()
        found.append(np.array(automaton.matches(codes)[length - 1 :]) >= length)
        automaton.add(codes)
    return found


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = words(Texts.of(column), NOT_SPACE)
    return found.codes, found.first, found.codes


def drop_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = SPAN_WORDS) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, ``n_removed`` and ``kept``, its words without repeated passages.

    Every word goes that is part of ``length`` consecutive words that also start
    earlier: in a document with a smaller key, or before in the same one. The
    first copy stays. Kept words are joined by one space. Null texts have no
    words. Rows that share key and text count as one document; a null key comes
    first.
    """
    doc = F.xxhash64(F.col(key), F.col(text))
    slim = docs.select(F.col(key).alias("id"), doc.alias("doc"), F.col(text).alias("content"))
    kind = Windows(_words, length, max(1, length // 4))
    spans = repeated_windows(slim, kind, lambda runs: windows_seen_before(runs, length), keep_first=True)

    def run(batches):
        for batch in batches:
            rows = []
            for value, some in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = (value or "").encode().split()
                edges = np.zeros(len(found) + 1, np.int32)
                if some:
                    np.add.at(edges, [s["start"] for s in some], 1)
                    np.add.at(edges, [s["last"] + length for s in some], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = b" ".join(w for w, g in zip(found, gone.tolist()) if not g) if some else b" ".join(found)
                rows.append((len(found), int(gone.sum()), kept.decode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.string()]))],
                [key, "n_words", "n_removed", "kept"])

    id_type = docs.schema[key].dataType.simpleString()
    return slim.join(spans, "doc", "left").select("id", "content", "spans").mapInArrow(
        run, f"`{key}` {id_type}, n_words bigint, n_removed bigint, kept string")
