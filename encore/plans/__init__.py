"""The store's reports, one function each, grouped by theme.

Every report takes a :class:`~encore.sources.store.Store` (plus its own
parameters, defaulting to the standard ones) and returns a lazy DataFrame with
fixed column names and types.  Each report can also be called as
``report(spark, path)`` to read the store from a folder of Parquet tables.
"""
