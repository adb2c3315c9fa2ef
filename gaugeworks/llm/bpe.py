"""Byte-pair encoding and decoding of whole texts with a given tokenizer file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.models import BPE

from gaugeworks.llm.sequences import append_columns

LEAF_CHARS = 1024
"""Unsplit text longer than this is encoded in parts that are then joined."""
KNOWN_WORDS = 120_000
"""Distinct words whose encoding a Python process remembers, about 200 bytes each."""
WORDS_AT_ONCE = 2048
"""New words encoded in one call; the tokenizer keeps about a kilobyte for each until the call's results are read."""
SEEN_BITS = 20
"""Size of the table, as a power of two, that tells words met before from new ones; most new words never come again."""
DECODED_ROWS = 256


class Codec:
    """Exact encoding with a BPE tokenizer that drops white space and ends words with a suffix.

    White space always ends a word there, so texts are cut at it and each
    distinct word is encoded once. A word without an inner boundary that is
    longer than ``leaf_chars`` is encoded as a tree: its parts in parallel, then
    neighbours are concatenated, re-encoding a window around the joint that
    grows until its first and last tokens are those that the parts had there.
    Neighbouring tokens that each encode alike together make the whole encoding
    right, so the result equals that of encoding the word at once.
    """

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.leaf_chars = leaf_chars
        self.added = {t.content: i for i, t in self.whole.get_added_tokens_decoder().items()}
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._seen = bytearray(1 << SEEN_BITS)
        self._mark, self._mark_id = next(
            ((c, ids[0]) for c in "|~^=+" if len(ids := self._ids(c)) == 1 and not any(c in t for t in self.added)), (None, None))
        self._tokens = [self.whole.id_to_token(i) for i in range(self.whole.get_vocab_size())]

    @cached_property
    def _models(self) -> tuple[Tokenizer, Tokenizer]:
        """For the inside and the end of a pre-token; only long words need them."""
        model = json.loads(self.whole.to_str())["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        return (Tokenizer(BPE(model["vocab"], merges)),
                Tokenizer(BPE(model["vocab"], merges, end_of_word_suffix=model["end_of_word_suffix"])))

    def _part(self, text: str, closing: bool) -> tuple[list[int], list[int]]:
        """Token ids and the end of each token in ``text``."""
        found = self._models[closing].encode(text, add_special_tokens=False)
        return found.ids, [end for _, end in found.offsets]

    def _joined(self, text: str, left: tuple, right: tuple, closing: bool) -> tuple[list[int], list[int]]:
        """Encoding of ``text`` from those of its two parts; ``closing`` if it ends the word."""
        (a, a_ends), (b, b_ends) = left, right
        cut, reach = a_ends[-1], 4
        while True:
            i, j = max(0, len(a) - reach), min(len(b), reach)
            begin, end = (a_ends[i - 1] if i else 0), cut + b_ends[j - 1]
            ids, ends = self._part(text[begin:end], closing and j == len(b))
            if (i == 0 or ids[0] == a[i]) and (j == len(b) or ids[-1] == b[j - 1]):
                return a[:i] + ids + b[j:], a_ends[:i] + [begin + e for e in ends] + [cut + e for e in b_ends[j:]]
            reach *= 2

    def unsplit(self, text: str) -> list[int]:
        """Ids of one pre-token, given in the characters of the model."""
        cuts = [*range(0, len(text), self.leaf_chars), len(text)]
        leaves = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        found = self._models[0].encode_batch(leaves[:-1], add_special_tokens=False)
        parts = [(len(s), (e.ids, [end for _, end in e.offsets])) for s, e in zip(leaves, found)]
        parts.append((len(leaves[-1]), self._part(leaves[-1], True)))
        while len(parts) > 1:
            paired, at = [], 0
            for k in range(0, len(parts) - 1, 2):
                (n, left), (m, right) = parts[k : k + 2]
                paired.append((n + m, self._joined(text[at : at + n + m], left, right, at + n + m == len(text))))
                at += n + m
            parts = paired + parts[len(parts) & ~1 :]
        return parts[0][1][0]

    def _long_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in self._added_pattern.split(word) if self._added_pattern else [word]:
            if piece in self.added:
                ids.append(self.added[piece])
            elif piece:
                for token, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(piece)):
                    ids += self.unsplit(token) if len(token) > self.leaf_chars else self._part(token, True)[0]
        return ids

    def _ids(self, text: str) -> list[int]:
        return self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _short_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids.

        A call for each word takes longer than its encoding, so many words go
        into one text, with a mark between them whose id no other word gives.
        """
        mark = self._mark.encode() if self._mark else b""
        alone = [w for w in words if mark in w]
        joined = [w for w in words if mark not in w]
        for part in (joined[i : i + WORDS_AT_ONCE] for i in range(0, len(joined), WORDS_AT_ONCE)):
            ids = np.array(self._ids((b" " + mark + b" ").join(part).decode()), "<u4")
            ends = np.append(np.flatnonzero(ids == self._mark_id), len(ids))
            if len(ends) != len(part):  # the normalizer made a mark of another character
                alone += part
                continue
            data, ends = ids.tobytes(), (4 * ends).tolist()
            yield from ((w, data[a:b]) for w, a, b in zip(part, [0, *(e + 4 for e in ends)], ends))
        yield from ((w, np.array(self._ids(w.decode()), "<u4").tobytes()) for w in alone)

    def _remember(self, found: dict[bytes, bytes]) -> None:
        """Keep the encodings of words that were met in an earlier call too, and forget those not met for longest."""
        places = [hash(w) & (len(self._seen) - 1) for w in found]
        again = [w for w, at in zip(found, places) if self._seen[at]]
        if 2 * self._seen.count(1) > len(self._seen):
            self._seen = bytearray(len(self._seen))
        for at in places:
            self._seen[at] = 1
        if len(self._known) + len(again) > KNOWN_WORDS // 2:
            self._older, self._known = self._known, {}
        self._known.update((w, found[w]) for w in again[: KNOWN_WORDS // 2])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where those of each text begin; null counts as empty."""
        split = [(t or "").encode().split() for t in texts.to_pylist()]
        words = {w for words in split for w in words}
        here = {w: self._known[w] for w in words & self._known.keys()}
        older = {w: self._older[w] for w in (words - here.keys()) & self._older.keys()}
        new = words - here.keys() - older.keys()
        found = dict(self._short_words([w for w in new if len(w) <= self.leaf_chars]))
        found.update((w, np.array(self._long_word(w.decode()), "<u4").tobytes()) for w in new if len(w) > self.leaf_chars)
        here |= older | found
        ids = [b"".join(map(here.__getitem__, words)) for words in split]
        self._remember(found)
        self._known.update(older)
        return np.frombuffer(b"".join(ids), "<u4"), np.cumsum([0, *(len(x) // 4 for x in ids)])

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        if self.whole.decoder is None:  # tokens are then joined by spaces
            tokens = list(map(self._tokens.__getitem__, ids.tolist()))
            return [" ".join(tokens[a:b]) for a, b in zip(first, first[1:])]
        return [self.whole.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(first, first[1:])]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a tokenizer file, made once in each Python process."""
    return Codec(path)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_ids``, the encoding of each whole text without special tokens; null gives none."""

    def ids(column: pa.Array) -> list[pa.Array]:
        found, first = codec(tokenizer_file).encode(column)
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found.astype(np.int32)))]

    return append_columns(docs, text, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], ids, keep_text)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text``, what the ids stand for, in one pass."""

    def both(column: pa.Array) -> list[pa.Array]:
        own = codec(tokenizer_file)
        found, first = own.encode(column)
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found.astype(np.int32))),
                pa.array(own.decode(found, first), pa.string())]

    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded_text", T.StringType())]
    return append_columns(docs, text, fields, both, keep_text)


def decode(encoded: DataFrame, tokenizer_file: str, token_ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded_text``, the text of its token ids, special tokens included; null ids give an empty text."""
    kept = [f for f in encoded.schema if f.name.lower() != "decoded_text"]
    at = [f.name for f in kept].index(token_ids)

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, DECODED_ROWS) for i in range(0, batch.num_rows, DECODED_ROWS)):
                column = part.column(at)
                counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
                texts = codec(tokenizer_file).decode(column.flatten().to_numpy(), np.cumsum([0, *counts]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*(f.name for f in kept), "decoded_text"])

    fields = [*kept, T.StructField("decoded_text", T.StringType())]
    return encoded.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, T.StructType(fields))
