"""attrition: churn prediction on Spark.

Composable DataFrame operators and jobs to load and clean subscriber
extracts, generate reproducible synthetic customers, fill missing values,
encode categories, split repeatably, fit and apply a logistic regression,
and report the confusion matrix and its ratios -- with every step expressed
as Spark work that partitions and shuffles with the data.

The package creates no session and changes no session setting; callers own
the ``SparkSession``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
