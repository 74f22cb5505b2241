"""kpiloom: a Spark-native KPI warehouse for a subscription product that also runs a
fleet of monitored wind-farm assets.

Raw Parquet tables (accounts, subscription periods, product events, assets, telemetry and
incident logs) are cleaned, modelled into dimensions and facts, and rolled up into reporting
marts, named metrics, dashboard data sets and a data-quality report. Every operator is a lazy
DataFrame function; nothing is collected to the driver.

Layout:

- ``kpiloom.sources``: declared raw schemas, validated reads, table writes and snapshots.
- ``kpiloom.functions``: reusable column expressions (text cleaning, calendar periods).
- ``kpiloom.operators``: the models and table operations, one module per subject area.
- ``kpiloom.plans``: the model graph, warehouse builds and ready-to-run jobs.
- ``kpiloom.streaming``: continuous and incremental maintenance of the facts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
