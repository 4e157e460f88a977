"""clicklab: click-through-rate analytics on Spark.

Profiles labelled impression logs, builds leakage-free features, trains
logistic, boosted-tree and factorization-network models under stratified
cross-validation, and evaluates them with exact metrics, all as DataFrame
and MLlib jobs.
"""

__version__ = "0.1.0"
