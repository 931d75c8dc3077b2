"""Text snippets for the independent SQL statements that state what some reports return.

Those statements are plain SQL over the raw tables, kept beside each report as
a second, independent definition to test it against.  DuckDB divides decimals
as binary floats, so exact rounded ratios are written on whole numbers.
"""

from __future__ import annotations


def round_ratio(num: str, den: str, scale: int = 2, factor: int = 1) -> str:
    """SQL for ``factor * num / den`` rounded half away from zero to ``scale`` places."""
    x = f"(CAST(({num}) * 100 AS HUGEINT) * {factor * 10 ** scale})"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"(sign({x}) * sign({d}) * ((2 * abs({x}) + abs({d})) // (2 * abs({d}))))"
    unit = "0." + "0" * (scale - 1) + "1"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST(CAST({q} AS DECIMAL(18,0)) * CAST({unit} AS DECIMAL({scale + 1},{scale})) AS DECIMAL(20,{scale})) END)")


def pct(part: str, whole: str, scale: int = 2) -> str:
    return round_ratio(part, whole, scale=scale, factor=100)


def mean(col: str, scale: int = 2) -> str:
    return round_ratio(f"sum({col})", f"count({col})", scale=scale)


# Each key once: repeated deliveries are exact copies of one row.
INVOICES = "inv AS (SELECT DISTINCT * FROM invoice)"
LINES = "ln AS (SELECT DISTINCT * FROM invoice_line)"
# Lifetime spend of each buyer with at least one invoice.
SPEND = (INVOICES + ", spend AS (SELECT b.customer_id, b.first_name, b.last_name, b.city, b.country, "
         "b.support_rep_id, count(*) AS nb_purchases, sum(i.total) AS spend "
         "FROM inv i JOIN buyer b ON i.customer_id = b.customer_id "
         "GROUP BY b.customer_id, b.first_name, b.last_name, b.city, b.country, b.support_rep_id)")
# Header revenue per month.
MONTHLY = (INVOICES + ", monthly AS (SELECT strftime(invoice_date, '%Y-%m') AS date_month, "
           "CAST(sum(total) AS DECIMAL(20,2)) AS revenue, count(*) AS invoices FROM inv GROUP BY 1)")
