"""Retail-banking analytics on Spark.

The library turns delivered customer, account and transaction data into a
bronze / silver / gold set of tables and answers the reporting questions asked
of them: per-customer summaries, dashboard measures, segment and city
breakdowns, time series, data-quality checks, change-feed merges, access
audits and streaming variants of the same jobs.

Every operator is a function from DataFrames to a DataFrame built with the
DataFrame API, so Catalyst plans the scans, joins and aggregations and the work
is distributed over the cluster.  Only :mod:`ledgerline.plans` and
:mod:`ledgerline.streaming` write to storage.
"""

__version__ = "0.1.0"
