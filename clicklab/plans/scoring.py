"""Scoring jobs with fixed token parameters from a trained factorization model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklab.fields import DENSE, SPARSE
from clicklab.functions import clean_label
from clicklab.operators import fm as FM
from clicklab.operators.metrics import auc_logloss
from clicklab.sources.tables import impressions, read_table


def fm_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise interaction term of each impression from token embeddings and field scales."""
    return FM.fm_interaction(
        impressions(spark, data_dir), read_table(spark, data_dir, "token_params"), read_table(spark, data_dir, "field_catalog")
    )


def score_fixed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click probability of each impression from fixed linear and interaction parameters."""
    return FM.score_fixed_weights(
        impressions(spark, data_dir), read_table(spark, data_dir, "token_params"), read_table(spark, data_dir, "field_catalog")
    )


def field_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC and log loss of the fixed model with each field withheld, and with none."""
    test = impressions(spark, data_dir).where("split = 'test'").withColumn("y", clean_label("label"))
    scores = FM.withheld_scores(test, read_table(spark, data_dir, "token_params"), read_table(spark, data_dir, "field_catalog"), keep=["y"])
    return auc_logloss(scores, ["field"]).select("field", "auc", "logloss")


# DuckDB SQL over the tables as views, stating what the scoring jobs return.



_TOKEN_VECTORS = """tp AS (SELECT DISTINCT field, token, weight, vec FROM token_params),
scale AS (SELECT field, coalesce(fm_scale, 1.0) AS a FROM field_catalog),
long AS (SELECT imp_id, field, token FROM (UNPIVOT (SELECT imp_id, """ + ", ".join(SPARSE) + """ FROM impressions)
         ON """ + ", ".join(SPARSE) + """ INTO NAME field VALUE token)),
hits AS (SELECT l.imp_id, l.field, tp.weight, tp.vec, s.a FROM long l
         JOIN tp ON tp.field = l.field AND tp.token = l.token JOIN scale s ON s.field = l.field),
comp AS (SELECT imp_id, field, a * unnest(vec) AS v, generate_subscripts(vec, 1) AS k FROM hits WHERE vec IS NOT NULL),
per_k AS (SELECT imp_id, k, sum(v) AS s, sum(v * v) AS q FROM comp GROUP BY imp_id, k),
fm AS (SELECT imp_id, 0.5 * sum(s * s - q) AS fm FROM per_k GROUP BY imp_id),
nf AS (SELECT imp_id, count(*) AS fields FROM hits WHERE vec IS NOT NULL GROUP BY imp_id),
lin AS (SELECT imp_id, sum(weight) AS w FROM hits GROUP BY imp_id)"""

FM_INTERACTION_SQL = f"""WITH {_TOKEN_VECTORS}
SELECT i.imp_id, coalesce(fm.fm, 0.0) AS fm, CAST(coalesce(nf.fields, 0) AS INTEGER) AS fields
FROM impressions i LEFT JOIN fm USING (imp_id) LEFT JOIN nf USING (imp_id)"""

SCORE_FIXED_WEIGHTS_SQL = f"""WITH {_TOKEN_VECTORS},
cw AS (SELECT """ + ", ".join(f"max(CASE WHEN field = '{c}' THEN weight END) AS w_{c}" for c in ["label", *DENSE]) + """ FROM field_catalog),
z AS (SELECT i.imp_id, cw.w_label + coalesce(lin.w, 0.0) + coalesce(fm.fm, 0.0) + """ + " + ".join(
    f"cw.w_{c} * ln(1 + CASE WHEN i.{c} IS NULL OR isnan(i.{c}) OR i.{c} < 0 THEN 0 ELSE i.{c} END)" for c in DENSE
) + """ AS z
      FROM impressions i CROSS JOIN cw LEFT JOIN lin USING (imp_id) LEFT JOIN fm USING (imp_id))
SELECT imp_id, z, 1 / (1 + exp(-z)) AS p FROM z"""
