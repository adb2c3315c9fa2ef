"""Quality scores from two classifiers that teach each other: one sees the text, one the metadata."""

from __future__ import annotations

from dataclasses import dataclass
from math import log
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.session import output_dir

ROUNDS = 3
SURE = 0.95
"""A document teaches the other view when its own view gives one value at least this probability, with and without
the value's base rate: else a common value would be taught on no evidence."""
TEXT_BUCKETS = 1 << 12
METADATA_BUCKETS = 1 << 10
METADATA = ("source", "lang", "n_chars")
TOKEN_BREAK = r"\s+|(?<=[^\p{Punct}])(?=\p{Punct})"
"""Ends words and begins runs of punctuation, which so count as words of their own."""
VIEWS = {"text_view": 0.1, "metadata_view": 0.5}
"""Smoothing of the naive Bayes model of each view, which needs one pass over the documents."""


def _metadata_value(docs: DataFrame, name: str) -> Column:
    """A column's value as text; numbers count by their order of magnitude, null as a value of its own."""
    column = F.col(f"`{name}`")
    if isinstance(docs.schema[name].dataType, T.NumericType):
        column = F.floor(F.log2(F.abs(column.cast("double")) + 1))
    return F.coalesce(column.cast("string"), F.lit(""))


def views(docs: DataFrame, text: str, metadata: tuple[str, ...], *kept: Column) -> DataFrame:
    """The columns ``kept``, how often each word occurs in the text, and the metadata, the last two as hashed vectors."""
    values = [_metadata_value(docs, name).alias(f"value_{i}") for i, name in enumerate(metadata)]
    tokens = F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), TOKEN_BREAK).alias("tokens")
    found = docs.select(*kept, tokens, *values)
    found = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=TEXT_BUCKETS).transform(found)
    found = Normalizer(inputCol="counts", outputCol="text_view").transform(found)
    names = [f"value_{i}" for i in range(len(metadata))]
    found = FeatureHasher(inputCols=names, outputCol="metadata_view", numFeatures=METADATA_BUCKETS).transform(found)
    return found.drop("tokens", "counts", *names)


@dataclass
class Classifier:
    """A model for each view and one that calibrates their margins together; without models, one probability for all."""

    text: NaiveBayesModel | None = None
    metadata: NaiveBayesModel | None = None
    combined: LogisticRegressionModel | None = None
    chance: float = 0.5


def _fitted(rows: DataFrame, view: str, label: Column) -> NaiveBayesModel:
    rows = rows.select(view, label.alias("label")).where("label IS NOT NULL")
    return NaiveBayes(featuresCol=view, smoothing=VIEWS[view]).fit(rows)


def _with_margin(rows: DataFrame, model: NaiveBayesModel, view: str, name: str) -> DataFrame:
    """``rows`` with the log odds of label 1 that ``model`` sees in ``view``."""
    model = model.copy().setFeaturesCol(view).setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("")
    return model.transform(rows).withColumn("raw", vector_to_array("raw")).withColumn(name, F.expr("raw[1] - raw[0]")).drop("raw")


def co_train(rows: DataFrame, rounds: int = ROUNDS) -> Classifier:
    """Fit both views on ``label`` and, round by round, on what the other view is sure of among all rows without one.

    Rows marked ``apart`` teach neither view; on them the margins of both are
    calibrated together.
    """
    learning = rows.where("NOT apart")
    labels = [F.col("label")] * 2
    sure = log(SURE / (1 - SURE))
    for left in reversed(range(rounds)):
        models = [_fitted(learning, view, label) for view, label in zip(VIEWS, labels)]
        if left:
            learning = rows.where("NOT apart")
            for model, view in zip(models, VIEWS):
                learning = _with_margin(learning, model, view, f"{view}_margin")
            told = []
            for model, view in zip(models, VIEWS):
                margin, base = F.col(f"{view}_margin"), float(model.pi[1] - model.pi[0])
                told.append(F.when(F.least(margin, margin - base) >= sure, 1.0).when(F.greatest(margin, margin - base) <= -sure, 0.0))
            labels = [F.coalesce("label", other) for other in reversed(told)]
    apart = _both_margins(rows.where("apart"), *models).select("margins", "label")
    return Classifier(*models, LogisticRegression(featuresCol="margins", regParam=1e-3, maxIter=20).fit(apart))


def _both_margins(rows: DataFrame, text: NaiveBayesModel, metadata: NaiveBayesModel) -> DataFrame:
    found = _with_margin(_with_margin(rows, text, "text_view", "text_margin"), metadata, "metadata_view", "metadata_margin")
    return VectorAssembler(inputCols=["text_margin", "metadata_margin"], outputCol="margins").transform(found)


def fit(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id",
        metadata: tuple[str, ...] = METADATA, rounds: int = ROUNDS) -> Classifier:
    """Learn ``label`` (0 or 1) from all labelled documents and, through the other view, from all without a label.

    The vectors of all documents are written once to the cluster's shared
    folder, and every round reads them there. A quarter of the labelled
    documents, by a hash of their key, is kept apart to calibrate the result.
    Of several labels with one key the highest counts; repeated documents teach
    as often as they occur. Without labels of both values nothing tells
    documents apart, and all get one probability: a half without any label,
    nearer to the only value the more labels there are.
    """
    own_key = F.coalesce(F.col(f"`{key}`").cast("string"), F.concat(F.lit("no key "), F.xxhash64(f"`{text}`").cast("string")))
    known = (labels.select(F.col(key).cast("string").alias("key"), F.col(label).cast("double").alias("label"))
             .dropna().groupBy("key").agg(F.max("label").alias("label")))
    apart = F.col("label").isNotNull() & (F.pmod(F.xxhash64("key"), F.lit(4)) == 0)
    path = output_dir(docs.sparkSession, "quality", uuid4().hex)
    views(docs, text, metadata, own_key.alias("key")).join(known, "key", "left").withColumn("apart", apart).drop("key").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    seen = {(r.apart, r.label): r["count"] for r in rows.where("label IS NOT NULL").groupBy("apart", "label").count().collect()}
    if len({value for _, value in seen}) < 2:
        ones = sum(n for (_, value), n in seen.items() if value == 1)
        return Classifier(chance=(ones + 1) / (sum(seen.values()) + 2))
    if len(seen) < 4:  # too few labels to keep some apart: all teach, and all calibrate
        both = F.explode(F.when(F.col("label").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
        rows = rows.withColumn("apart", both)
    return co_train(rows, rounds)


def score(docs: DataFrame, classifier: Classifier, text: str = "text", metadata: tuple[str, ...] = METADATA,
          keep_text: bool = True) -> DataFrame:
    """``docs`` with ``text_margin``, ``metadata_margin`` and ``quality_score``, the calibrated probability of label 1.

    Null texts count as empty, and a null in the metadata as a value of its own.
    Every row gets its own score, repeated ones too. Columns of ``docs`` with
    the names of the new ones are replaced.
    """
    new = ("text_margin", "metadata_margin", "quality_score")
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in new and (keep_text or c != text)]
    if classifier.combined is None:
        return docs.select(*kept, F.lit(0.0).alias(new[0]), F.lit(0.0).alias(new[1]), F.lit(classifier.chance).alias(new[2]))
    found = _both_margins(views(docs, text, metadata, F.struct(*kept).alias("doc")), classifier.text, classifier.metadata)
    found = classifier.combined.copy().setProbabilityCol("chances").transform(found)
    return found.select("doc.*", *new[:2], vector_to_array("chances")[1].alias(new[2]))
