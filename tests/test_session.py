"""Sessions on installations that set nothing."""

from __future__ import annotations

import os
import subprocess
import sys

JOB = """
from pyspark.sql import SparkSession
from clicklab.session import checkpoint_root, work_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
root = checkpoint_root(spark)
assert checkpoint_root(spark) == root or spark.sparkContext.getCheckpointDir().startswith("file:" + root)
assert spark.range(3).checkpoint().count() == 3
spark.range(2).write.parquet(work_dir(spark, "job"))
"""


def test_checkpoints_without_any_configuration(tmp_path):
    """A local session gets a folder of its own if ``spark.checkpoint.dir`` isn't set."""
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(p for p in sys.path if p), "PYSPARK_SUBMIT_ARGS": "pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", JOB], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
