"""Rank documents for short query texts by weighted term frequency, with a search over two trees.

Documents and queries are sparse vectors of the queries' terms. A tree over
each side holds, per node, the largest value of every coordinate below it. The
product of two nodes' maxima bounds the score of every pair below them, so a
pair of nodes goes as a whole when that bound is under the weakest score among
the best results that its queries have so far. At the leaves the product is the
score itself. Nothing is estimated: pruning never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm.sequences import ALPHANUMERIC, LOWER_ASCII, Texts, Words, list_array, slices, words
from gaugeworks.session import output_dir

BLOCK_BYTES = 16 << 20
"""Query text that the driver cuts into blocks at once."""

MATRIX_CELLS = 1 << 21
"""Size of the largest matrix of queries by terms, or of documents by terms, that a process holds.

More queries take more passes over the documents' vectors.
"""

FAN_OUT = 8
PILOT_SHARE = 64
"""One document in so many is searched first. Its best scores are a floor that the others must reach."""


def _terms(column: pa.Array) -> Words:
    texts = Texts.of(column)
    return words(Texts(LOWER_ASCII[texts.data], texts.offsets), ALPHANUMERIC)


class Tree:
    """A hierarchy over the rows of a matrix; each node holds its rows' largest value per column.

    Rows are halved again and again at the column whose values spread most, so that neighbours are alike.
    ``levels`` go from the root's children down to single rows, ``FAN_OUT`` times as many nodes each.
    """

    def __init__(self, matrix: np.ndarray):
        self.order = self._sorted(matrix, np.arange(len(matrix)))
        level, self.levels = matrix[self.order], []
        while True:
            self.levels.append(level)
            if len(level) <= FAN_OUT:
                break
            level = np.maximum.reduceat(level, np.arange(0, len(level), FAN_OUT), axis=0)
        self.levels.reverse()

    def _sorted(self, matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if len(rows) <= FAN_OUT:
            return rows
        column = matrix[np.ix_(rows, [np.argmax(matrix[rows].var(axis=0))])][:, 0]
        rows = rows[np.argsort(column, kind="stable")]
        # Cut where a level of the tree has a boundary.
        half = max(FAN_OUT, len(rows) // 2 // FAN_OUT * FAN_OUT)
        return np.concatenate([self._sorted(matrix, rows[:half]), self._sorted(matrix, rows[half:])])


@dataclass
class Queries:
    """A block of queries: ids, sorted term hashes, and which terms each query has."""

    ids: np.ndarray
    vocabulary: np.ndarray
    has: np.ndarray


def _blocks(items: pa.Table) -> Iterator[Queries]:
    """Queries with at least one term, in blocks whose matrix has at most ``MATRIX_CELLS``, or of one query."""
    found = _terms(items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.string()))
    own = [np.unique(found.codes[a:b]) for a, b in zip(found.first, found.first[1:])]
    ids, start, size = items.column("id").to_numpy(), 0, 0
    for end in range(1, len(own) + 1):
        size += len(own[end - 1])
        if end < len(own) and (size + len(own[end])) * (end + 1 - start) <= MATRIX_CELLS:
            continue
        members = [i for i in range(start, end) if len(own[i])]
        if members:
            vocabulary = np.unique(np.concatenate([own[i] for i in members]))
            has = np.zeros((len(members), len(vocabulary)))
            for row, i in enumerate(members):
                has[row, np.searchsorted(vocabulary, own[i])] = 1
            yield Queries(ids[members], vocabulary, has)
        start, size = end, 0


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: id, number of all its terms, and the query terms it has with their counts."""
    schema = (T.StructType().add("id", "long").add("length", "long").add("terms", T.ArrayType(T.IntegerType()))
              .add("counts", T.ArrayType(T.IntegerType())))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = _terms(part.column(1))
                at = np.searchsorted(vocabulary, found.codes).clip(max=len(vocabulary) - 1)
                hit = vocabulary[at] == found.codes
                doc = np.repeat(np.arange(part.num_rows), np.diff(found.first))[hit]
                keys, counts = np.unique(doc * len(vocabulary) + at[hit], return_counts=True)
                first = np.searchsorted(keys, np.arange(part.num_rows + 1) * len(vocabulary))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(found.first), pa.int64()), list_array(first, keys % len(vocabulary), pa.int32()),
                     list_array(first, counts, pa.int32())], names)

    return docs.mapInArrow(run, schema)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows of each query from rows of (query, score, id); equal scores by id."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < k]


def _search(vectors: DataFrame, weighted: np.ndarray, n: int, total: int, k: int, floor: np.ndarray) -> DataFrame:
    """Each task's best ``k`` documents per query, among those that reach the query's ``floor``."""
    queries = Tree(weighted)
    levels, order, floors = queries.levels, queries.order, floor[queries.order]
    width = weighted.shape[1]
    rows = max(1, MATRIX_CELLS // width)
    schema = T.StructType().add("query", "long").add("score", "long").add("id", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weakest, best = floors.copy(), np.zeros((0, 3), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids, length = part.column(0).to_numpy(), part.column(1).to_numpy()
                counts = part.column(3).flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                matrix = np.zeros((part.num_rows, width), weighted.dtype)
                scale = 20 * (50 + 50 * length * n // total)
                matrix[doc, part.column(2).flatten().to_numpy()] = 1_000_000_000 * counts // (1000 * counts + scale[doc])
                docs = Tree(matrix)
                query, node, score = _pairs(levels, docs.levels, weakest)
                best = _best(np.concatenate([best, np.stack([query, score.astype(np.int64), ids[docs.order[node]]], axis=1)]), k)
                full = np.flatnonzero(np.bincount(best[:, 0], minlength=len(weakest)) == k)
                last = np.searchsorted(best[:, 0], full, side="right") - 1
                weakest[full] = np.maximum(weakest[full], best[last, 1])
        best[:, 0] = order[best[:, 0]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in best.T], schema.names)

    return vectors.mapInArrow(run, schema)


def _pairs(queries: list[np.ndarray], docs: list[np.ndarray], weakest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, document and score of all pairs that reach the query's weakest score, found from both roots down."""
    alive = np.ones((1, 1), bool)
    depth = max(len(queries), len(docs))
    for step in range(depth):
        # The shorter tree waits at its children of the root.
        left, right = (levels[max(0, step - depth + len(levels))] for levels in (queries, docs))
        alive = _widened(_widened(alive, len(left), 0), len(right), 1)
        below = len(queries) - 1 - max(0, step - depth + len(queries))
        least = weakest
        for _ in range(below):
            least = np.minimum.reduceat(least, np.arange(0, len(least), FAN_OUT))
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        bound = left[rows] @ right[columns].T
        here = alive[np.ix_(rows, columns)] & (bound >= np.maximum(least[rows], 1)[:, None])
        alive = np.zeros(alive.shape, bool)
        alive[np.ix_(rows, columns)] = here
    query, node = np.nonzero(here)
    return rows[query], columns[node], bound[query, node]


def _widened(alive: np.ndarray, size: int, axis: int) -> np.ndarray:
    """The flags of parents handed down to their children, if this side went down a level."""
    return alive if alive.shape[axis] == size else np.repeat(alive, FAN_OUT, axis=axis).take(np.arange(size), axis=axis)


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", doc_text: str = "text",
                     query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """For each query the ``k`` documents with the highest scores above 0: query id, ``rank`` from 1, document id, ``score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. A document's score adds up, over the
    distinct terms of the query, the term's rarity times its saturated frequency, which counts less in long documents.
    All documents enter the statistics and the search. Equal scores go by document id.

    Null and empty texts have no terms, are never found and find nothing. Ids are whole numbers; documents without one count
    in the statistics only, and queries without one are left out. Repeated documents are ranked one by one, repeated queries
    answered once, and other columns ignored. Terms are compared by a 64-bit hash. Only queries go to the executors, in blocks of bounded size; documents stay
    where they are, as vectors in the shared folder.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{doc_text}`").alias("text"))
    items = queries.select(F.col(f"`{query_id}`").cast("long").alias("id"), F.col(f"`{query_text}`").alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    found = []
    for part in range(parts):
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        found += [_ranked_block(spark, rows, block, k) for block in _blocks(own.orderBy("id", "text").toArrow())]
    schema = f"`{query_id}` bigint, rank int, `{doc_id}` bigint, score bigint"
    if not found:
        return spark.createDataFrame([], schema)
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    return best.select(F.col("item").alias(query_id), "rank", F.col("id").alias(doc_id), "score")


def _ranked_block(spark, rows: DataFrame, block: Queries, k: int) -> DataFrame:
    path = output_dir(spark, "term_vectors", uuid4().hex)
    _vectors(rows, block.vocabulary).write.parquet(path)
    vectors = spark.read.parquet(path)
    n, total = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = np.zeros(len(block.vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(f) + 1))) for f in frequency], np.float64)
    weighted = block.has * weight
    if weighted.sum(axis=1).max() * 1_000_000 >= 1 << 53:  # beyond what doubles hold exactly
        weighted = weighted.astype(np.int64)
    named = vectors.where("id IS NOT NULL AND size(terms) > 0")
    floor = np.zeros(len(block.ids), np.int64)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    pilot = _search(named.where(F.pmod(F.xxhash64("id"), F.lit(PILOT_SHARE)) == 0), weighted, n, max(total, 1), k, floor)
    for query, score in ranked(pilot).where(F.col("rank") == k).select("query", "score").collect():
        floor[query] = score
    best = ranked(_search(named, weighted, n, max(total, 1), k, floor))
    names = spark.createDataFrame([(i, int(item)) for i, item in enumerate(block.ids)], "query long, item long")
    return best.join(F.broadcast(names), "query")
