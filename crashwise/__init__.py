"""crashwise: road-collision analytics on Spark DataFrames.

Loads and cleans collision records (from typed tables or from raw CSV export
lines), then computes weekly, borough and contributing-factor reports, data
quality audits, correction merges and streaming versions of the reports.
Every job is a composition of Spark built-ins so Catalyst can prune, push down
and partially aggregate it.
"""

__all__ = ["schema"]
