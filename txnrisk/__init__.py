"""txnrisk: a Spark-native bronze -> silver -> gold pipeline for risk-scored transactions.

Landed transaction rows (bronze) are cleaned into one row per transaction (silver) and
summarised into risk totals (gold). Around that core the package offers data-quality
diagnostics for the landing zone, incremental and streaming loads, status-history
tracking and risk analytics. Everything is expressed with the DataFrame API so Catalyst
plans it and it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
