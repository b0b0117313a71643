"""riskframe: credit-risk and churn-scoring data jobs on Apache Spark.

Layers (raw, cleaned, features), quality reports, exact stratified splits, model fitting with
MLlib, evaluation and fairness metrics, and batch or streaming scoring, all as DataFrame jobs.
"""

__version__ = "0.1.0"
