"""How compliance develops: what re-uploads change, and how long a city stays below a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.config import MEASURES


def revision_report(lines: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Per re-uploaded file: lines kept, added and removed against the version before it, and both mean scores.

    ``lines`` are the typed lines of all uploads. Versions share a ``file_path`` and follow each other by ``uploaded_at``,
    then ``file_id``. Lines are equal when date and measures are, null equal to null, and are paired one to one.

    Every line counts once for its own version and once, as "before", for the next one. Both sides meet in one grouping by
    content, which is partly done before the shuffle, so no pair of lines is ever built.
    """
    by_time = Window.partitionBy("file_path").orderBy("uploaded_at", "file_id")
    versions = upload_files.select("file_id", F.lag("file_id").over(by_time).alias("previous_file_id"),
                                   F.lead("file_id").over(by_time).alias("next_file_id"))
    content = ["date", *MEASURES]
    sides = F.array(F.struct(F.col("file_id").alias("version"), F.lit(1).alias("after")),
                    F.struct(F.col("next_file_id").alias("version"), F.lit(0).alias("after")))
    counted = (lines.select("file_id", *content, "overall_compliance").join(versions, "file_id")
               .select(*content, "overall_compliance", F.inline(sides)).where("version IS NOT NULL")
               .groupBy("version", *content)
               .agg(F.sum("after").alias("now"), F.sum(1 - F.col("after")).alias("then"), F.first("overall_compliance").alias("score")))
    scored = lambda n: F.sum(F.when(F.col("score").isNotNull(), F.col(n)))
    changes = counted.groupBy("version").agg(
        F.sum(F.least("now", "then")).alias("lines_kept"), F.sum(F.greatest(F.col("now") - F.col("then"), F.lit(0))).alias("lines_added"),
        F.sum(F.greatest(F.col("then") - F.col("now"), F.lit(0))).alias("lines_removed"),
        F.try_divide(F.sum(F.col("score") * F.col("then")), scored("then")).alias("overall_before"),
        F.try_divide(F.sum(F.col("score") * F.col("now")), scored("now")).alias("overall_after"))
    report = versions.where("previous_file_id IS NOT NULL").join(changes.withColumnRenamed("version", "file_id"), "file_id", "left")
    counts = ["lines_kept", "lines_added", "lines_removed"]
    return report.select("file_id", "previous_file_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
                         "overall_before", "overall_after")


def breach_streaks(records: DataFrame, minimum: float) -> DataFrame:
    """Unbroken runs of calendar months in which a city's mean overall compliance is below ``minimum``.

    A month without a score ends a run. Records become one row per city and month first, partly before the shuffle; the
    windows see only those.
    """
    months = records.where("date IS NOT NULL AND overall_compliance IS NOT NULL").groupBy(
        "city", F.trunc("date", "month").alias("month")).agg(
        F.avg("overall_compliance").alias("figure"), F.sum("overall_compliance").alias("total"), F.count("overall_compliance").alias("n"))
    number = F.year("month") * 12 + F.month("month")
    by_month = Window.partitionBy("city").orderBy("month")
    # Within a run, month numbers and positions grow together.
    runs = (months.withColumn("latest", F.max("month").over(Window.partitionBy("city"))).where(F.col("figure") < minimum)
            .withColumn("run", number - F.row_number().over(by_month)))
    return runs.groupBy("city", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").cast("int").alias("n_months"),
        (F.sum("total") / F.sum("n")).alias("avg_overall_compliance"), (F.max("month") == F.first("latest")).alias("ongoing")).drop("run")
