"""Reading the store's tables, exporting reports and making them reachable from SQL."""
