"""Jobs over experiment logs: gains, seed spread, early stopping and the run table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklab.operators import runs as R
from clicklab.session import work_dir
from clicklab.sources.run_table import RunTable
from clicklab.sources.tables import read_table


def ablation_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of each logged hybrid configuration over the all-off run of its seed."""
    return R.ablation_gains(read_table(spark, data_dir, "run_results"))


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of test metrics over seeds per configuration."""
    return R.seed_stability(read_table(spark, data_dir, "run_results"))


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and stopping round per run and fold from the validation history."""
    return R.best_iteration(read_table(spark, data_dir, "run_history"), read_table(spark, data_dir, "run_results"))


def upsert_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged runs into a run table; merging them again changes nothing."""
    runs = read_table(spark, data_dir, "run_results")
    table = RunTable(spark, work_dir(spark, "run_table"))
    table.merge(runs)
    table.merge(runs)
    return table.read()


# DuckDB SQL over the tables as views, stating what the run-log jobs return.

_SWITCHES = "use_mi, use_bin, use_te, use_sfm, use_bn"

_COUNTING_RUNS = f"""counting AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY model, seed, {_SWITCHES} ORDER BY finished_at DESC, run_id DESC) AS k
    FROM run_results WHERE test_auc IS NOT NULL)
  WHERE k = 1
)"""

SEED_STABILITY_SQL = f"""WITH {_COUNTING_RUNS}
SELECT model, {_SWITCHES}, count(*) AS seeds, avg(test_auc) AS mean_auc, stddev_samp(test_auc) AS sd_auc,
       min(test_auc) AS min_auc, max(test_auc) AS max_auc, avg(test_logloss) AS mean_logloss
FROM counting GROUP BY model, {_SWITCHES}"""

ABLATION_GAINS_SQL = f"""WITH {_COUNTING_RUNS},
h AS (SELECT * FROM counting WHERE model = 'hybrid'),
base AS (SELECT seed, test_auc AS base_auc, test_logloss AS base_ll FROM h
         WHERE NOT use_mi AND NOT use_bin AND NOT use_te AND NOT use_sfm AND NOT use_bn)
SELECT h.seed, {', '.join('h.' + s for s in _SWITCHES.split(', '))}, h.run_id, h.test_auc,
       h.test_auc - b.base_auc AS gain_auc, h.test_logloss - b.base_ll AS gain_logloss
FROM h LEFT JOIN base b ON b.seed = h.seed"""
