"""Language identification by cross-parsing texts against labelled samples."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm.sequences import append_columns

SAMPLE_DOCS = 64
SAMPLE_CHARS = 40_000
BLOCK_CHARS = 256
UNDETERMINED = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions by state of the automaton that reads exactly the substrings of ``codes`` from state 0."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new, state = len(step), last
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and code not in step[state]:
            step[state][code] = new
            state = link[state]
        if state >= 0:
            target = step[state][code]
            if length[target] != length[state] + 1:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and step[state].get(code) == target:
                    step[state][code] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return step


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class Parser:
    """Automata of all languages in one table.

    ``table[state * symbols + symbol]`` is the next state; where the phrase at
    hand can't go on, it is the complement of the state after the symbol as the
    first of a new phrase.
    """

    languages: list[str]
    alphabet: np.ndarray
    symbols: int
    table: np.ndarray
    roots: np.ndarray
    rates: np.ndarray
    _is_letter: np.ndarray | None = None

    def __getstate__(self) -> dict:
        """Packed, since a Python process keeps what it was sent beside the tables made of it; most entries repeat."""
        packed = {name: compress(getattr(self, name), 1) for name in ("alphabet", "table")}
        return self.__dict__ | packed | {"_is_letter": None}

    def __setstate__(self, state: dict) -> None:
        unpacked = {name: np.frombuffer(decompress(state[name]), np.int32) for name in ("alphabet", "table")}
        self.__dict__.update(state | unpacked)

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by text and language, and how many symbols each text has.

        A text is its lower-cased letters, with one gap for what stands between
        words. It is parsed in blocks of ``BLOCK_CHARS``, so that all blocks of
        many texts advance together.
        """
        if self._is_letter is None:
            self._is_letter = _letters()
        lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        points = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le"), np.uint32)
        first = np.cumsum([0, *pc.utf8_length(lower).to_pylist()])
        letter = self._is_letter[points]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        kept = np.concatenate([[0], np.cumsum(keep)])[first]
        symbols = np.where(letter, self.alphabet[points], 0)[keep]
        sizes = np.diff(kept)
        blocks = -(-sizes // BLOCK_CHARS)
        text = np.repeat(np.arange(len(sizes)), blocks)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = kept[text] + nth * BLOCK_CHARS
        left = np.minimum(kept[text + 1] - start, BLOCK_CHARS)
        order = np.argsort(-left, kind="stable")
        start, left, text = start[order], left[order], text[order]
        state = np.repeat(self.roots[:, None], len(start), axis=1)
        breaks = np.ones(state.shape, np.int32)
        active = np.searchsorted(-left, -np.arange(BLOCK_CHARS), "left")
        for i in range(int(left[0]) if len(left) else 0):
            n = active[i]
            after = self.table[state[:, :n] * self.symbols + symbols[start[:n] + i]]
            new = after >> 31
            breaks[:, :n] -= new
            state[:, :n] = after ^ new
        counts = np.stack([np.bincount(text, row, len(sizes)) for row in breaks], axis=1)
        letters = np.diff(np.concatenate([[0], np.cumsum(letter)])[first])
        return counts, np.where(letters > 0, sizes, 0)

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        if not self.languages:
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        counts, sizes = self.phrases(texts)
        cost = counts / np.maximum(sizes, 1)[:, None] / self.rates
        ranked = np.sort(cost, axis=1)
        margin = 1 - ranked[:, 0] / ranked[:, 1] if len(self.languages) > 1 else np.ones(len(sizes))
        best = np.array([*self.languages, UNDETERMINED], object)[np.where(sizes > 0, cost.argmin(axis=1), -1)]
        return [pa.array(best, pa.string()), pa.array(np.where(sizes > 0, margin, 0.0), pa.float64())]


def _parser(samples: dict[str, list[str]], sample_chars: int) -> Parser:
    """Half of each language's sampled texts make its automaton; the others tell its usual phrases a symbol."""
    languages = sorted(samples)
    letters = sorted({c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha()})
    alphabet = np.full(0x110000, len(letters) + 1, np.int32)  # the last symbol: letters that no sample has
    alphabet[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
    symbols = len(letters) + 2
    tables, roots, size = [], [], 0
    for language in languages:
        codes: list[int] = []
        for text in samples[language][::2]:
            if not codes or len(codes) + len(text) <= sample_chars:
                words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
                codes += [int(alphabet[ord(c)]) if c != " " else 0 for c in " " + " ".join(words)]
        steps = suffix_automaton(codes)
        fresh = np.full(symbols, size, np.int32)
        fresh[list(steps[0])] = np.array(list(steps[0].values()), np.int32) + size
        table = np.tile(~fresh, (len(steps), 1))
        for state, step in enumerate(steps):
            for symbol, target in step.items():
                table[state, symbol] = target + size
        tables.append(table)
        roots.append(size)
        size += len(steps)
    parser = Parser(languages, alphabet, symbols, np.concatenate(tables).ravel(), np.array(roots, np.int32),
                    np.ones(len(languages)))
    rates = np.full(len(languages), np.nan)
    for k, language in enumerate(languages):
        if others := samples[language][1::2]:
            counts, sizes = parser.phrases(pa.array(others))
            if (sizes > 0).any():
                rates[k] = np.median(counts[sizes > 0, k] / sizes[sizes > 0])
    usual = np.nanmean(rates) if np.isfinite(rates).any() else 1.0
    parser.rates = np.where(np.isfinite(rates), rates, usual)
    return parser


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
        sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> Parser:
    """Learn every language of ``labelled`` from about ``sample_docs`` texts each, chosen by a hash of ``key`` and text.

    An automaton holds whole texts of up to ``sample_chars`` characters
    together. Rows without text or language are left out. If no row is left, the
    parser knows no language and calls every text undetermined.
    """
    rows = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return Parser([], np.zeros(0x110000, np.int32), 0, np.zeros(0, np.int32), np.zeros(0, np.int32), np.ones(0))
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, sample_docs / n)))
    samples = defaultdict(set)
    for row in rows.where((draw < share[F.col("lang")]) | (share[F.col("lang")] >= 1)).collect():
        samples[row.lang].add(row.text)
    ordered = {lang: sorted(texts, key=lambda t: (len(t) > sample_chars, crc32(t.encode()))) for lang, texts in samples.items()}
    return _parser(ordered, sample_chars)


def identify(docs: DataFrame, parser: Parser, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: the language whose sample parses each whole text into fewest phrases.

    A phrase is the longest string from where the last one ended that occurs in
    the language's sample. Phrases count against what texts of the language
    usually need. ``score`` is 0 where the second language does as well and
    nears 1 with the distance. Texts that are null or have no letter get
    ``und`` and 0.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return append_columns(docs, text, fields, parser.predict, keep_text)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: a third of all, by the CRC of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))
