"""From raw documents to token ids: clean a corpus for language-model training.

Each stage takes what the one before kept. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm import bpe, decontamination, jaccard_join, language_id, line_dedup
from gaugeworks.llm.queries import tokenizer_file
from gaugeworks.session import output_dir, table_path

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in batches of ``BATCH_BYTES``, unless the session has a bound of its own.

    Otherwise it counts rows only, and a batch of long texts takes much memory
    on both sides.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in a language; those without any letter go, also where no document names its language."""
    bound_batches(spark)
    parser = language_id.fit(docs)
    if not parser.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, parser)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has too; those with nothing left go."""
    bound_batches(spark)
    found = line_dedup.drop_repeated_lines(docs)
    left = found.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    bound_batches(spark)
    return jaccard_join.one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    bound_batches(spark)
    found = decontamination.benchmark_hits(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.where(F.size("hit_items") == 0).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    bound_batches(spark)
    found = bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), tokenizer_file(), keep_text=False)
    return found.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", in_known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``, each result written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = output_dir(spark, "corpus", uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
