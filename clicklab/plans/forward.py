"""Validation forward in time: each day of the log is scored by a model of the days before it.

Random folds let a model see rows from the days it is tested on. Serving never
does, so this is the fairer figure for a model that is retrained daily.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklab.models.sgd import SlotLogisticSGD
from clicklab.operators.metrics import auc_logloss
from clicklab.plans.models import linear_design
from clicklab.session import checkpoint_root, work_dir
from clicklab.sources import click_log as L
from clicklab.sources.tables import read_table


def forward_scores(rows: DataFrame, day, penalty: str = "l2", alpha: float = 1e-5, seed: int = 2026) -> DataFrame:
    """(file_name, line_no, label, p) of the rows of ``day``; encoders and model see earlier days only.

    ``rows`` are typed log rows with a ``day``. Row ids, which decide the order
    of training, come from the rows up to that day, so later days change nothing.
    """
    seen = L.with_row_ids(rows.where(F.col("day") <= day)).withColumnRenamed("row_id", "imp_id")
    seen = seen.withColumn("split", F.when(F.col("day") < day, "train").otherwise("test")).checkpoint()
    design, n_slots = linear_design(seen)
    model = SlotLogisticSGD(penalty, alpha, seed=seed).fit(design.where("split = 'train'"), n_slots)
    return seen.select(*L.LOG_KEY, "label", "imp_id").join(model.score(design.where("split = 'test'")), "imp_id").drop("imp_id")


def validate_forward(rows: DataFrame, out_dir: str, parallelism: int = 4) -> DataFrame:
    """(day, train_rows, rows, clicks, auc, logloss) for each day of ``rows`` but the first.

    Each day's scores are written to ``out_dir/day=<date>``, and the metrics
    describe what was written. A day whose earlier days hold one class gets no
    model, no scores and null metrics.
    """
    spark = rows.sparkSession
    days = rows.groupBy("day").agg(F.count("*").alias("rows"), F.sum("label").cast("long").alias("clicks"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # over one row a day
    days = days.select("day", F.sum("rows").over(before).alias("train_rows"), "rows", "clicks", F.sum("clicks").over(before).alias("_clicks"))
    days = days.where("train_rows is not null").checkpoint()

    def one(day) -> None:
        forward_scores(rows, day).write.parquet(f"{out_dir}/day={day}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = [r.day for r in days.where("_clicks between 1 and train_rows - 1").collect()]
        list(pool.map(one, fitted))
    if not fitted:
        return days.select("day", "train_rows", "rows", "clicks", F.lit(None).cast("double").alias("auc"), F.lit(None).cast("double").alias("logloss"))
    stored = spark.read.parquet(out_dir).select(F.col("day").cast("date").alias("day"), "p", F.col("label").alias("y"))
    metrics = auc_logloss(stored, ["day"]).select("day", "auc", "logloss")
    return days.drop("_clicks").join(metrics, "day", "left")


def forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and log loss of each day of the log under a logistic regression of all earlier days."""
    checkpoint_root(spark)
    typed = L.typed_rows(L.parse_lines(L.first_delivery(read_table(spark, data_dir, "log_lines"))))
    rows = typed.withColumn("day", L.day_of_path("file_name")).where("day is not null").checkpoint()
    return validate_forward(rows, work_dir(spark, "forward-scores"))
