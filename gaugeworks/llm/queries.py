"""The operators of this package, applied to a folder of tables."""

from __future__ import annotations

import hashlib
import os
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm import (bpe, decontamination, exact_dedup, jaccard_join, language_id, license_scan, line_dedup, quality, ranked_search,
                            secret_scan, substring_dedup, suffix_dedup)
from gaugeworks.llm.sequences import append_columns
from gaugeworks.session import output_dir, table_path

TOKENIZER = "word_bpe_49k.json"

# Phrases that settle a document's licence wherever they stand, and their labels.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _read(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, or else in that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words inside benchmark passages of ten words, and the items that they come from."""
    docs = _read(spark, tables).select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, _read(spark, tables, "benchmark"), keep_text=False)
    items = F.array_join(F.array_sort(F.col("hit_items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"), "hit_items")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the copy of its exact text that stays, the one with the largest id.

    Null text counts as empty. Rows that repeat the id of the copy that stays are kept with it.
    """
    rows = lambda docs: docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"), "_metadata")
    docs = _read(spark, tables)
    # A stream reads a folder or a pattern; the table may be a single file.
    stream = spark.readStream.schema(docs.schema).parquet(table_path(tables, "{documents}"))
    seen = exact_dedup.seen_digests(rows(stream), output_dir(spark, "exact_copies", uuid4().hex))
    found = exact_dedup.keepers(rows(docs).select("id", "text"), seen)
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many tokens its text has, and digests of their ids and of the text decoded from them."""
    path = tokenizer_file()

    def digests(column: pa.Array) -> list[pa.Array]:
        codec = bpe.codec(path)
        ids, first = codec.encode(column)
        texts = codec.decode(ids, first)
        return [pa.array(np.diff(first), pa.int64()),
                pa.array([hashlib.sha256(ids[a:b].tobytes()).hexdigest() for a, b in zip(first, first[1:])], pa.string()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())]

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    return append_columns(_read(spark, tables).select("doc_id", "text"), "text", fields, digests, keep_text=False)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the predicted language, learned from the two thirds of documents that are not held out."""
    docs = _read(spark, tables)
    held_out = language_id.held_out(F.col("doc_id"))
    parser = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), parser, keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many secrets of each strong kind it has, a digest of those, and all spans."""
    found = secret_scan.find_secrets(_read(spark, tables).select("doc_id", "text"), keep_text=False)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    strong = secret_scan.KINDS[:3]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = joined(F.filter("secrets", lambda s: s.kind.isin(strong)))
    return found.select("doc_id", *map(count, strong), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its text without lines that nearly repeat an earlier line, and how many went."""
    found = line_dedup.drop_repeated_lines(_read(spark, tables).select("doc_id", "text"))
    return found.select("doc_id", "lines_removed", "text")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: size of its set of five-word sequences, and the group of near copies that it belongs to."""
    return jaccard_join.similar_groups(_read(spark, tables).select("doc_id", "text"))


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: bytes in strings of 400 bytes that occur elsewhere too, and a digest of the others."""
    found = suffix_dedup.drop_repeated_bytes(_read(spark, tables).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words in passages of 20 words that occur earlier too, and a digest of the others."""
    found = substring_dedup.drop_repeated_passages(_read(spark, tables).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the probability that it is of good quality, and whether it is more likely good than not."""
    docs = _read(spark, tables)
    classifier = quality.fit(docs, _read(spark, tables, "labels"), "quality")
    found = quality.score(docs, classifier, keep_text=False)
    return found.select("doc_id", "text_margin", "metadata_margin", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: places of the settled licence phrases, their labels, and those together with all other licences found."""
    found = license_scan.find_licenses(_read(spark, tables).select("doc_id", "text"), LICENSE_PHRASES, keep_text=False)
    places = F.filter("licenses", lambda x: x.form == "phrase")
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x.label))), ",")
    words = F.transform(places, lambda x: x.word)
    return found.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
                        F.array_max(words).alias("last_word"), labels(places).alias("base_labels"),
                        labels(F.col("licenses")).alias("labels"), F.col("license_score").alias("score"))


def benchmark_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Per benchmark item: the 50 documents that match its words best."""
    return ranked_search.ranked_documents(_read(spark, tables), _read(spark, tables, "benchmark"))
