"""Evaluation jobs over stored model scores and the impressions' labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklab.fields import SPARSE
from clicklab.operators import metrics as M
from clicklab.operators.calibration import recalibrate
from clicklab.operators.reshape import to_long
from clicklab.session import checkpoint_root, work_dir
from clicklab.sources.predictions import PredictionStore
from clicklab.sources.tables import impressions, read_table

MODELS = ["lr", "gbdt", "deepfm", "hybrid_base", "hybrid_full"]


def _scored(spark: SparkSession, data_dir: str, split: str | None = "test") -> DataFrame:
    return M.label_scores(read_table(spark, data_dir, "predictions"), impressions(spark, data_dir), split)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact test AUC per model, ties counted half."""
    return M.roc_auc(_scored(spark, data_dir), ["model"])


def log_loss(spark: SparkSession, data_dir: str, eps: float = M.LOGLOSS_EPS) -> DataFrame:
    """Clipped test log loss per model."""
    return M.log_loss(_scored(spark, data_dir), ["model"], eps=eps)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC points of each model's test scores."""
    return M.roc_curve(_scored(spark, data_dir), ["model"])


def curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each model's test ROC points."""
    return M.curve_area(_scored(spark, data_dir), ["model"])


def fold_metrics(spark: SparkSession, data_dir: str, model: str = "hybrid_full") -> DataFrame:
    """AUC and log loss per validation fold of a model's out-of-fold scores, plus their mean."""
    s = _scored(spark, data_dir, None).where((F.col("model") == model) & F.col("fold").isNotNull())
    per_fold = M.auc_logloss(s, ["fold"]).select(F.col("fold").cast("int").alias("fold"), "auc", "logloss")
    mean = per_fold.agg(F.lit(None).cast("int").alias("fold"), F.avg("auc").alias("auc"), F.avg("logloss").alias("logloss"))
    return per_fold.unionByName(mean)


def cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled out-of-fold and test metrics per model."""
    s = _scored(spark, data_dir, None)
    s = s.withColumn("scope", F.when(F.col("split") == "train", F.lit("oof")).otherwise(F.lit("test")))
    return M.auc_logloss(s, ["model", "scope"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by test AUC over the test rows every model scored."""
    s = _scored(spark, data_dir)
    n_models = s.select("model").distinct().count()
    common = s.groupBy("row_id").agg(F.countDistinct("model").alias("_m")).where(F.col("_m") == n_models).select("row_id")
    s = s.join(common, "row_id", "left_semi")
    auc = M.roc_auc(s, ["model"]).select("model", "auc", (F.col("positives") + F.col("negatives")).alias("rows"))
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("auc"), "model"))
    return auc.select("model", "auc", rank.cast("int").alias("rank"), "rows")


def auc_gain_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference in test AUC of each pair of models, with its standard error on the rows that both scored."""
    return M.auc_gains(_scored(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Mean score against click rate per model and band of test scores; a score of 1 is in the last band."""
    band = sum((F.col("p") >= k / bands).cast("int") for k in range(1, bands))
    return _scored(spark, data_dir).groupBy("model", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("y").cast("long").alias("clicks"), F.avg("p").alias("mean_p"), F.avg("y").alias("click_rate")
    )


def segment_report(spark: SparkSession, data_dir: str, frequent: int = 500_000) -> DataFrame:
    """Each model's quality within every value of every sparse field, over its test scores; null is a value too.

    A row's scores travel together, once for each field, to where its value is
    judged. Values on more than ``frequent`` rows are judged by buckets of scores.
    """
    named = [F.concat(F.lit("="), c).alias(c) for c in SPARSE]  # '=' before a value, so that null can be '' and still join
    values = impressions(spark, data_dir).select(F.col("imp_id").alias("row_id"), *[F.coalesce(v, F.lit("")).alias(c) for v, c in zip(named, SPARSE)])
    scores = _scored(spark, data_dir).groupBy("row_id", "y").agg(F.collect_list(F.struct("model", "p")).alias("scores"))
    cells = to_long(scores.join(values, "row_id"), ["y", "scores"], SPARSE, feature="field")
    cell = ["field", "value"]
    common = F.broadcast(cells.groupBy(*cell).count().where(F.col("count") > frequent).select(*cell))
    each = lambda rows: rows.select(*cell, "y", F.explode("scores").alias("s")).select("s.model", *cell, "y", "s.p")
    parts = 1 + read_table(spark, data_dir, "predictions").count() * len(SPARSE) // 1_000_000  # rows that a task sorts, whatever the table's size
    rare = each(cells.join(common, cell, "left_anti").repartition(parts, *cell))
    by = ["model", *cell]
    found = M.quality(rare, by, buckets=1).unionByName(M.quality(each(cells.join(common, cell, "left_semi")), by))
    value = F.when(F.col("value") != "", F.substring("value", 2, 2**31 - 1)).alias("value")
    return found.select("model", "field", value, "rows", "click_rate", "mean_p", "auc", "logloss")


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores as click rates, by what the labels of each model's out-of-fold train scores say."""
    checkpoint_root(spark)
    scored = _scored(spark, data_dir, None)
    return recalibrate(scored.where("split = 'test'"), scored.where("split = 'train'"))


def read_predictions(spark: SparkSession, data_dir: str, models: list[str] = MODELS) -> DataFrame:
    """Test scores aligned with labels, one column per model."""
    s = _scored(spark, data_dir)
    wide = s.groupBy("row_id", "y").pivot("model", list(models)).agg(F.first("p"))
    return wide.select("row_id", F.col("y").cast("int").alias("label"), *[F.col(m) for m in models])


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every model's scores partitioned by model, then read the table back.

    Each model is written as its own run, and the first model is written a
    second time to show that a rewrite replaces just that partition.
    """
    preds = read_table(spark, data_dir, "predictions")
    store = PredictionStore(spark, work_dir(spark, "predictions"))
    models = sorted(r.model for r in preds.select("model").distinct().collect())
    for m in models:
        store.write(preds.where(F.col("model") == m))
    if models:
        store.write(preds.where(F.col("model") == models[0]))
    return store.read()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC per model from 2^20 fixed score bins."""
    return M.approx_roc_auc(_scored(spark, data_dir), ["model"]).select("model", "approx_auc")


# DuckDB SQL over the tables as views, stating what the evaluation jobs return.

_LABELLED = """labelled AS (
  SELECT s.model, s.row_id, s.split, s.fold, s.p, coalesce(i.label, 0) AS y
  FROM (SELECT DISTINCT model, row_id, split, fold, p FROM predictions) s
  LEFT JOIN impressions i ON i.imp_id = s.row_id
)"""


def _auc_sql(source: str, keys: str) -> str:
    """Exact AUC per ``keys`` of ``source`` (keys..., p, y): ties count half."""
    return f"""(SELECT {keys}, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                ELSE sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
            sum(pos) AS positives, sum(neg) AS negatives
     FROM (SELECT {keys}, p, pos, neg,
                  coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY p
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
           FROM (SELECT {keys}, p, sum(y) AS pos, count(*) - sum(y) AS neg FROM {source} GROUP BY {keys}, p))
     GROUP BY {keys})"""


def _logloss_sql(source: str, keys: str) -> str:
    q = "greatest(least(p, 1 - 1e-7), 1e-7)"
    return f"""(SELECT {keys}, avg(-(y * ln({q}) + (1 - y) * ln(1 - {q}))) AS logloss, count(*) AS rows
     FROM {source} GROUP BY {keys})"""


ROC_AUC_SQL = f"""WITH {_LABELLED}, t AS (SELECT * FROM labelled WHERE split = 'test')
SELECT * FROM {_auc_sql('t', 'model')}"""

LOG_LOSS_SQL = f"""WITH {_LABELLED}, t AS (SELECT * FROM labelled WHERE split = 'test')
SELECT * FROM {_logloss_sql('t', 'model')}"""

CV_REPORT_SQL = f"""WITH {_LABELLED},
t AS (SELECT model, CASE WHEN split = 'train' THEN 'oof' ELSE 'test' END AS scope, p, y FROM labelled)
SELECT a.model, a.scope, a.auc, l.logloss, l.rows
FROM {_auc_sql('t', 'model, scope')} a JOIN {_logloss_sql('t', 'model, scope')} l USING (model, scope)"""

FOLD_METRICS_SQL = f"""WITH {_LABELLED},
t AS (SELECT fold, p, y FROM labelled WHERE model = 'hybrid_full' AND fold IS NOT NULL),
f AS (SELECT a.fold, a.auc, l.logloss FROM {_auc_sql('t', 'fold')} a JOIN {_logloss_sql('t', 'fold')} l USING (fold))
SELECT fold, auc, logloss FROM f
UNION ALL SELECT NULL, avg(auc), avg(logloss) FROM f"""

COMPARE_MODELS_SQL = f"""WITH {_LABELLED},
t AS (SELECT * FROM labelled WHERE split = 'test'),
common AS (SELECT row_id FROM t GROUP BY row_id
           HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM t)),
c AS (SELECT t.* FROM t JOIN common USING (row_id)),
a AS (SELECT a.model, a.auc, a.positives + a.negatives AS rows FROM {_auc_sql('c', 'model')} a)
SELECT model, auc, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model) AS INTEGER) AS rank, rows FROM a"""

READ_PREDICTIONS_SQL = f"""WITH {_LABELLED}
SELECT row_id, CAST(any_value(y) AS INTEGER) AS label, """ + ", ".join(
    f"max(CASE WHEN model = '{m}' THEN p END) AS {m}" for m in MODELS
) + " FROM labelled WHERE split = 'test' GROUP BY row_id"

AUC_GAIN_TEST_SQL = """WITH s AS (
  SELECT DISTINCT p.model, p.row_id, p.p, coalesce(i.label, 0) AS y FROM predictions p JOIN impressions i ON i.imp_id = p.row_id WHERE p.split = 'test'),
pairs AS (SELECT a.model AS model_a, b.model AS model_b, a.row_id, a.y, a.p AS pa, b.p AS pb FROM s a JOIN s b ON a.row_id = b.row_id AND a.model < b.model),
w AS (SELECT *, sum(y) OVER m AS np, sum(1 - y) OVER m AS nn,
  sum(1 - y) OVER (la RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - sum(1 - y) OVER ea / 2 AS na,
  sum(1 - y) OVER (lb RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - sum(1 - y) OVER eb / 2 AS nb,
  sum(y) OVER (la RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - sum(y) OVER ea / 2 AS xa,
  sum(y) OVER (lb RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - sum(y) OVER eb / 2 AS xb
  FROM pairs WINDOW m AS (PARTITION BY model_a, model_b), la AS (PARTITION BY model_a, model_b ORDER BY pa), lb AS (PARTITION BY model_a, model_b ORDER BY pb),
  ea AS (PARTITION BY model_a, model_b, pa), eb AS (PARTITION BY model_a, model_b, pb)),
c AS (SELECT model_a, model_b, y, np, nn, CASE WHEN y = 1 THEN na / nn ELSE (np - xa) / np END AS a, CASE WHEN y = 1 THEN nb / nn ELSE (np - xb) / np END AS b FROM w),
g AS (SELECT model_a, model_b, count(*) AS rows, avg(a) FILTER (y = 1) AS auc_a, avg(b) FILTER (y = 1) AS auc_b,
  sqrt(var_samp(b - a) FILTER (y = 1) / any_value(np) + var_samp(b - a) FILTER (y = 0) / any_value(nn)) AS std_error FROM c GROUP BY ALL)
SELECT model_a, model_b, rows, auc_a, auc_b, auc_b - auc_a AS gain, std_error, CASE WHEN std_error > 0 THEN (auc_b - auc_a) / std_error END AS z FROM g"""

SEGMENT_REPORT_SQL = f"""WITH {_LABELLED},
t AS (SELECT model, u.field, u.value, p, y FROM labelled JOIN impressions i ON i.imp_id = row_id,
      LATERAL (SELECT unnest([{", ".join(f"'{c}'" for c in SPARSE)}]) AS field, unnest([{", ".join(f"i.{c}" for c in SPARSE)}]) AS value) u
      WHERE labelled.split = 'test'),
r AS (SELECT model, field, value, avg(y) AS click_rate, avg(p) AS mean_p FROM t GROUP BY ALL)
SELECT r.model, r.field, r.value, l.rows, r.click_rate, r.mean_p, a.auc, l.logloss
FROM r JOIN {_auc_sql('t', 'model, field, value')} a ON a.model = r.model AND a.field = r.field AND a.value IS NOT DISTINCT FROM r.value
JOIN {_logloss_sql('t', 'model, field, value')} l ON l.model = r.model AND l.field = r.field AND l.value IS NOT DISTINCT FROM r.value"""
