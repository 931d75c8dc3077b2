"""encore: sales analytics for a digital music store, built on Spark DataFrames.

The library reads the store's raw tables (invoices, their lines, buyers,
staff and the catalogue), and turns them into reports: revenue trends,
geography, customer segments and rankings, churn signals, best sellers,
dead stock, cross-sell pairs and sales-team credit.  Every report is a
function from a :class:`~encore.sources.store.Store` to a lazy DataFrame,
so Catalyst plans the whole job and nothing is collected on the driver.
"""

from encore.sources.store import Store, load_store

__all__ = ["Store", "load_store"]
