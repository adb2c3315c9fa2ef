"""Link documents whose word n-gram sets are similar, and find the groups that links form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm.components import components
from gaugeworks.llm.sequences import LOWER_ASCII, NOT_SPACE, RunHashes, Texts, list_array, mix, run_starts, slices, words
from gaugeworks.session import dropping_shuffles

GRAM_WORDS = 5
PERCENT = 75
SAMPLE_DOCUMENTS = 4000
COMMON_GRAMS = 200_000
"""So many documents show which n-grams are common, and at most so many of those are remembered. They only set the order
in which n-grams are compared: any order finds every link, but this one makes few pairs without a link."""
COLUMN_BLOCKS = 4
MAP_WORDS = 16
"""64-bit words of a set's bit map, which has a bit for every hash that some n-gram of the set falls on."""

LEAST_MARKS = 1 << 15
MOST_MARKS = 1 << 26
"""Bits of the map that tells which texts are compared: the least is what Spark's bitmap functions put in a row."""

LEADS = 3
"""Every set is first compared with at most so many others. That joins most near copies before all that are still apart are compared."""


def gram_sets(column: pa.Array, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, sorted, all in a row, and where each text's begin.

    A text of fewer words has its whole sequence as the only one.
    """
    texts = Texts.of(column)
    found = words(Texts(LOWER_ASCII[texts.data], texts.offsets), NOT_SPACE)
    hashes = RunHashes(found.codes)
    starts = np.flatnonzero(run_starts(found.first, gram))
    counts = np.diff(found.first)
    short = np.flatnonzero((counts > 0) & (counts < gram))
    grams = np.concatenate([hashes.every(gram)[starts], hashes.of(found.first[short], counts[short])])
    text = np.concatenate([np.searchsorted(found.first, starts, "right") - 1, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(len(column) + 1))


def _size_and_node(docs: DataFrame, gram: int) -> DataFrame:
    """Per document: size of its set, ``node``, a hash that only equal sets share (null without a set), and its bit map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, 2)):
            grams, first = gram_sets(part.column(2), gram)
            size = np.diff(first)
            bits = np.zeros((part.num_rows, 64 * MAP_WORDS), bool)
            bits[np.repeat(np.arange(part.num_rows), size), mix(grams) % np.uint64(64 * MAP_WORDS)] = True
            maps = np.packbits(bits, axis=1).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(size, pa.int64()), pa.array(_nodes(grams, first), pa.int64(), mask=size == 0),
                 list_array(np.arange(part.num_rows + 1) * MAP_WORDS, maps, pa.int64())], ["id", "doc", "n", "node", "map"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, doc bigint, n bigint, node bigint, map array<bigint>")


def _nodes(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _common(docs: DataFrame, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that several documents of a bounded sample share, sorted, and in how many they are."""
    total = docs.count()
    some = docs.sample(min(1.0, SAMPLE_DOCUMENTS / max(total, 1)), seed=1).limit(2 * SAMPLE_DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, 0)):
            yield pa.RecordBatch.from_arrays([pa.array(gram_sets(part.column(0), gram)[0].view(np.int64))], ["gram"])

    counts = some.select("text").mapInArrow(run, "gram bigint").groupBy("gram").count().where("count > 1")
    found = counts.orderBy(F.desc("count"), "gram").limit(COMMON_GRAMS).toArrow()
    grams, count = found["gram"].to_numpy().view(np.uint64), found["count"].to_numpy()
    order = np.argsort(grams)
    return grams[order], count[order]


def _incidence(docs: DataFrame, gram: int, percent: int) -> DataFrame:
    """The part of the sets by n-grams matrix that any link must touch: ``gram``, ``node``, ``n`` and ``place``.

    In one order of all n-grams, rare ones first, two linked sets of n and m share one of their first n - 0.75 n + 1 and
    m - 0.75 m + 1 (at 75 %). ``place`` is the n-gram's number in that order within the set.
    """
    common, counts = _common(docs, gram)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, 0)):
            grams, first = gram_sets(part.column(0), gram)
            node, which = np.unique(_nodes(grams, first), return_index=True)  # equal sets once
            size = np.diff(first)
            text = np.repeat(np.arange(part.num_rows), size)
            often = np.zeros(len(grams), np.int64)
            if len(common):
                at = np.searchsorted(common, grams).clip(max=len(common) - 1)
                often = np.where(common[at] == grams, counts[at], 0)
            order = np.lexsort((grams, often, text))
            place = np.arange(len(grams)) - first[text]
            need = -(-percent * size // 100)
            row = np.full(part.num_rows, -1)
            row[which] = np.arange(len(node))
            kept = np.flatnonzero((place <= (size - need)[text]) & (row[text] >= 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[order][kept].view(np.int64)), pa.array(node[row[text[kept]]]), pa.array(size[text[kept]], pa.int32()),
                 pa.array(place[kept], pa.int32())], ["gram", "node", "n", "place"])

    return docs.select("text").mapInArrow(run, "gram bigint, node bigint, n int, place int")


def _marks(wanted: DataFrame) -> np.ndarray:
    """A bit map, as bytes, with a bit for the ``doc`` of every row. Its size is bounded, so other documents may share a bit."""
    size = min(MOST_MARKS, max(LEAST_MARKS, 1 << (16 * wanted.count()).bit_length()))
    place = F.pmod("doc", F.lit(size)) + 1  # the functions below count from 1
    found = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    marks = np.zeros((size // LEAST_MARKS, LEAST_MARKS // 8), np.uint8)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"].to_pylist()):
        marks[bucket - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _encoded(docs: DataFrame, wanted: DataFrame, gram: int, encode: Callable[[np.ndarray], bytes]) -> DataFrame:
    """``node`` and ``code``, its encoded set, for the documents in ``wanted`` and a few others.

    Most other texts are left out where they are read, so that no text is shuffled.
    """
    marks = _marks(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy() & (8 * len(marks) - 1)
            marked = batch.filter(pa.array((marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
            for part in slices(marked, 1):
                grams, first = gram_sets(part.column(1), gram)
                codes = [encode(grams[a:b]) for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(_nodes(grams, first)), pa.array(codes, pa.binary())], ["node", "code"])

    return docs.select("doc", "text").mapInArrow(run, "node bigint, code binary").dropDuplicates(["node"])


def sketch(grams: np.ndarray) -> bytes:
    """The size of a set, and a bit map that grows with it: four to eight bits for each n-gram."""
    bits = np.zeros(max(64, 1 << (4 * len(grams) - 1).bit_length()), bool)
    bits[mix(grams) & np.uint64(len(bits) - 1)] = True
    return len(grams).to_bytes(8, "little") + np.packbits(bits).tobytes()


def sketches_allow(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two sketches allow a link: each bit that one set has alone is an n-gram that the other lacks."""
    n, m = (int.from_bytes(x[:8], "little") for x in (a, b))
    size = min(len(a), len(b)) - 8
    x, y = (np.bitwise_or.reduce(np.frombuffer(s, np.uint8, offset=8).reshape(-1, size)) for s in (a, b))
    shared = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
    return shared * (100 + percent) >= (n + m) * percent


def shared_enough(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b|, for sorted sets.

    Shared n-grams are counted by blocks of columns. A pair is discarded as soon
    as the columns that are left can't bring it to the size that it needs.
    """
    need = -(-percent * (len(a) + len(b)) // (100 + percent))
    edges = np.arange(1, COLUMN_BLOCKS, dtype=np.uint64) * np.uint64((1 << 64) // COLUMN_BLOCKS)
    ends_a, ends_b = ([0, *np.searchsorted(x, edges), len(x)] for x in (a, b))
    shared = 0
    for i in range(COLUMN_BLOCKS):
        if shared + min(len(a) - ends_a[i], len(b) - ends_b[i]) < need:
            return False
        shared += len(np.intersect1d(a[ends_a[i] : ends_a[i + 1]], b[ends_b[i] : ends_b[i + 1]], assume_unique=True))
    return shared >= need


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two sets can still overlap enough if ``gram`` is the first n-gram that they share."""
    left = F.least(F.col(f"{a}n") - F.col(f"{a}place"), F.col(f"{b}n") - F.col(f"{b}place"))
    return left * (100 + percent) >= (F.col(f"{a}n") + F.col(f"{b}n")) * percent


def _maps_allow(a: str, b: str, percent: int) -> Column:
    """Whether two bit maps allow a link: each bit that one set has alone is an n-gram that the other lacks."""
    alone = lambda x, y: sum((F.bit_count(F.get(f"{x}map", F.lit(i)).bitwiseAND(F.bitwise_not(F.get(f"{y}map", F.lit(i)))))
                              for i in range(MAP_WORDS)), F.lit(0))
    shared = F.least(F.col(f"{a}n") - alone(a, b), F.col(f"{b}n") - alone(b, a))
    return shared * (100 + percent) >= (F.col(f"{a}n") + F.col(f"{b}n")) * percent


def _linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, gram: int, percent: int) -> DataFrame:
    """The pairs of nodes whose sets overlap enough.

    Sets are sent once for each of their pairs, so the much smaller sketches first rule out most pairs that are no links.
    """
    same = lambda a, b, percent: shared_enough(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
    for encode, allow in ((sketch, sketches_allow), (np.ndarray.tobytes, same)):
        pairs = pairs.checkpoint()
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "of.doc"), "node")
        pairs = _allowed(pairs, _encoded(docs, wanted.select("doc"), gram, encode), allow, percent)
    return pairs.checkpoint()


def _allowed(pairs: DataFrame, codes: DataFrame, allow: Callable[[bytes, bytes, int], bool], percent: int) -> DataFrame:
    @F.pandas_udf(T.BooleanType())
    def allowed(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([allow(x, y, percent) for x, y in zip(a, b)], dtype=bool)

    side = lambda name: codes.select(F.col("node").alias(name), F.col("code").alias(f"code_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(allowed("code_a", "code_b")).select("a", "b")


def _led(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """For every node, up to ``LEADS`` others to compare it with: in as many orders of all nodes, the first that leads one of its n-grams."""
    same = Window.partitionBy("gram")
    leads = [F.min(F.struct(F.xxhash64("node", F.lit(i)).alias("order"), "node", "n", "place")).over(same) for i in range(LEADS)]
    # Dealt before the leads are computed, which take more room than the rows.
    led = members.repartition("gram").withColumn("leads", F.array(*leads)).select("node", "n", "place", F.posexplode("leads").alias("turn", "lead"))
    led = led.where((F.col("node") != F.col("lead.node")) & _possible("", "lead.", percent))
    pairs = led.groupBy("node", "turn").agg(F.min(F.struct("lead.order", "lead.node")).alias("lead")).select(
        F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("n", "map"))), side)
    return pairs.where(_maps_allow("a_", "b_", percent)).select("a", "b")


def _apart(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes that share an n-gram, may be linked, and are in different groups so far."""
    mixed = members.groupBy("gram").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y").select("gram")
    some = members.join(mixed, "gram", "left_semi").join(nodes.select("node", "map"), "node")
    other = some.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "place", "label", "map")))
    may_link = (F.col("some.gram") == F.col("other.gram")) & (F.col("label") < F.col("other_label")) & _possible(
        "", "other_", percent) & _maps_allow("", "other_", percent)
    return some.alias("some").join(other.alias("other"), may_link).select(
        F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def _grouped(docs: DataFrame, text: str, key: str, gram: int, percent: int) -> DataFrame:
    """Per row: ``id``, ``doc`` (a hash of key and text), ``n`` and ``first``, the id and doc that stand for its group."""
    slim = docs.select(F.col(key).alias("id"), F.xxhash64(F.col(key), F.col(text)).alias("doc"), F.col(text).alias("text"))
    with dropping_shuffles(docs.sparkSession):
        known = _size_and_node(slim, gram).checkpoint()
        nodes = known.where("n > 0").groupBy("node").agg(F.min(F.struct("id", "doc", "n", "map")).alias("of")).select(
            "node", "of", "of.n", "of.map").checkpoint()
        entries = _crowded(_incidence(slim, gram, percent)).checkpoint()
        links = _linked(_led(entries, nodes, percent), slim, nodes, gram, percent)
        labels = components(links)
        members = entries.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        more = _linked(_apart(members, nodes, percent), slim, nodes, gram, percent)
        if not more.isEmpty():
            labels = components(links.unionByName(more))
    grouped = nodes.select("node", F.struct("of.id", "of.doc").alias("of")).join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = grouped.groupBy("label").agg(F.min("of").alias("first"))
    whole = grouped.select("node", "label").join(first, "label").select("node", "first")
    return known.select("id", "doc", "n", "node").join(whole, "node", "left").select(
        "id", "doc", "n", F.coalesce("first", F.struct("id", "doc")).alias("first"))


def _crowded(incidence: DataFrame) -> DataFrame:
    """The entries of n-grams that several sets have, once each."""
    same = Window.partitionBy("gram")
    marked = incidence.withColumns({"least": F.min("node").over(same), "last": F.max("node").over(same)})
    return marked.where("least != last").drop("least", "last").dropDuplicates(["gram", "node"])


def similar_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", gram: int = GRAM_WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: its ``key``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``gram``-word sequences, A-Z
    lower-cased, overlap in ``percent`` of their union. ``component_id`` is the
    least key that links lead to. Texts that are null or have no word have no
    set and stand alone.

    Equal sets count as one node, however many documents have them. Candidates
    come from the incidence of nodes and n-grams, of which only each node's
    rarest n-grams matter. Every node is first compared with a few others. That
    joins most near copies, so that afterwards only nodes that are still apart are
    compared with each other. A pair is dropped early when the n-grams after the
    one it shares, or the bits that one of the sets lacks, can't leave the
    overlap that its sizes ask for.
    """
    return _grouped(docs, text, key, gram, percent).select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("first.id").alias("component_id"))


def one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id", gram: int = GRAM_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` with the least key of their group of near copies; of rows that repeat key and text, one."""
    stay = _grouped(docs, text, key, gram, percent).where("doc = first.doc").select(F.col("doc").alias("_doc")).distinct()
    marked = docs.withColumn("_doc", F.xxhash64(F.col(key), F.col(text)))
    return marked.join(stay, "_doc", "left_semi").dropDuplicates(["_doc"]).drop("_doc")
