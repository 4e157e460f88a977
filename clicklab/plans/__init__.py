"""End-to-end jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the Parquet tables ``impressions``, ``log_lines``,
``predictions``, ``field_catalog``, ``token_params``, ``run_results`` and
``run_history``. Jobs that must leave tables behind write them under the
shared folder named by ``spark.checkpoint.dir``.
"""
