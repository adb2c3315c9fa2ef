"""Find credentials in texts, linking weak parts that only mean something together."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gaugeworks.llm.sequences import append_columns

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Parts that are weak alone.
IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]{3,})""",
                        re.IGNORECASE | re.ASCII)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{20,}={0,2}(?![A-Za-z0-9+/=_-])")
ENDPOINT = re.compile(r"[a-z][a-z0-9+]{1,9}://[^\s\"'<>]+")
SCOPE_END = re.compile(r"\n[^\S\n]*\n")

KINDS = ["assign", "access", "hex", "identifier", "opaque", "endpoint"]


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what is a secret on its own."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def linked_spans(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak parts that have their complement in the same paragraph.

    An identifier needs a secret, an opaque string an identifier, an endpoint
    both. Each part looks up the neighbouring parts in order of place, so that
    many parts in a text make no pairs.
    """
    opaque = [(m.start(), 4, m.end()) for m in OPAQUE.finditer(text)]
    if not strong and not opaque:
        return []
    taken = sorted((a, b) for a, _, b in strong)
    reach = [0, *accumulate((b for _, b in taken), max)]  # the furthest end among the first spans
    free = lambda a, b: reach[bisect_left(taken, (b,))] <= a
    opaque = [s for s in opaque if free(s[0], s[2])]
    identifiers = [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text) if free(*m.span())]
    endpoints = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    scopes = [m.start() for m in SCOPE_END.finditer(text)]
    secrets = sorted(a for a, kind, _ in [*strong, *opaque] if kind != 1)
    owners = sorted(a for a, kind, _ in [*strong, *identifiers] if kind in (1, 3))

    def near(part: tuple[int, int, int], places: list[int]) -> bool:
        scope = bisect_right(scopes, part[0])
        low = scopes[scope - 1] if scope else 0
        high = scopes[scope] if scope < len(scopes) else len(text)
        return bisect_left(places, low) < bisect_left(places, high)

    return ([p for p in identifiers if near(p, secrets)] + [p for p in opaque if near(p, owners)]
            + [p for p in endpoints if near(p, secrets) and near(p, owners)])


def find_secrets(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end) by start, then kind.

    Places count characters; the end is exclusive. ``assign``, ``access`` and
    ``hex`` are secrets on their own. ``identifier``, ``opaque`` and
    ``endpoint`` are reported only beside the parts that complete them. Null
    and empty texts have none.
    """

    def run(column: pa.Array) -> list[pa.Array]:
        rows = []
        for value in column.to_pylist():
            strong = strong_spans(value or "")
            spans = sorted(strong + linked_spans(value or "", strong))
            rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
        return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]

    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
    return append_columns(docs, text, [T.StructField("secrets", T.ArrayType(span))], run, keep_text)
