"""Turning scores into click rates by isotonic regression."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recalibrate(scores: DataFrame, known: DataFrame) -> DataFrame:
    """(row_id, model, p, calibrated) for the ``scores`` of each model that ``known`` has scores of.

    ``known`` has model, p and the label y. Each model gets the non-decreasing
    function of its score that fits these labels best in the least squares,
    linear between known scores and constant beyond them. Equal scores are one
    weighted point, so that fitting moves distinct scores rather than rows.
    """
    points = known.groupBy("model", "p").agg(F.avg("y").alias("y"), F.count("*").cast("double").alias("n")).checkpoint()
    vector = VectorAssembler(inputCols=["p"], outputCol="_x")
    fit = IsotonicRegression(featuresCol="_x", labelCol="y", weightCol="n", predictionCol="calibrated")
    out = scores.sparkSession.createDataFrame([], "row_id long, model string, p double, calibrated double")
    for (model,) in points.select("model").distinct().orderBy("model").collect():
        own = F.col("model") == model
        fitted = fit.fit(vector.transform(points.where(own)))
        out = out.unionByName(fitted.transform(vector.transform(scores.where(own))).select(*out.columns))
    return out
