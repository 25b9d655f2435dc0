"""bookwise: order-book analytics on Spark DataFrames.

Depth snapshots become ticks, minute bars, feed-health verdicts, time-series
features, direction labels, training samples, model scores and trade reports.
Every operator is a DataFrame-to-DataFrame function; jobs in ``bookwise.plans``
compose them and ``bookwise.streaming`` runs the live variants.
"""

__all__ = ["session"]
