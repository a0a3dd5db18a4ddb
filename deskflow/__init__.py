"""deskflow: Spark-native monthly growth reporting and account-to-organization enrichment.

Two jobs are built from composable ``DataFrame -> DataFrame`` operators:

* the growth report, a month x region scorecard of desk capacity, occupancy, churn,
  retention and desk sales against plans (``deskflow.plans.report``), and
* the override sync, which maps newly requested accounts to organizations through landed
  company profiles and keeps a profile history and a rejects table (``deskflow.plans.sync``).

Operators live in ``deskflow.operators``; ``deskflow.plans`` loads tables from a folder and
runs them with the configured parameters; ``deskflow.streaming`` holds the incremental
versions driven by Structured Streaming.
"""

__version__ = "0.1.0"
