"""lapse: customer-retention analytics on Spark.

From a loyalty-points transaction log the package builds daily snapshots of
behavioural features, labels customers who go quiet, trains and evaluates
MLlib churn classifiers and stores churn scores, using only DataFrame, SQL,
Structured Streaming and MLlib APIs.

Subpackages:

* ``sources``   -- raw table readers, the clean log, the partitioned store.
* ``functions`` -- small column expressions shared by the operators.
* ``operators`` -- DataFrame-to-DataFrame building blocks (features, labels,
  splits, curves, metrics, reports, models).
* ``plans``     -- jobs that chain operators and sinks end to end.
* ``streaming`` -- Structured Streaming versions of the ingest and refresh jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
