"""Sales-team reports: revenue credited to support employees through the buyers they serve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import sqltext as Q
from encore.functions.measures import full_name, money, month_label, rounded_ratio
from encore.operators.hierarchy import roll_up
from encore.operators.ranking import rank_desc
from encore.operators.running import running_total
from encore.plans.base import report
from encore.plans.common import one, buyer_spend
from encore.sources.checkpoints import cut_lineage
from encore.sources.store import Store


def _credited(store: Store) -> DataFrame:
    """employee_id, spend, nb_purchases per buyer whose support rep is an existing employee."""
    spend = buyer_spend(store, "support_rep_id").where(F.col("support_rep_id").isNotNull())
    return (spend.join(store.employee.select(F.col("employee_id").alias("support_rep_id")), "support_rep_id", "left_semi")
            .select(F.col("support_rep_id").alias("employee_id"), "customer_id", "spend", "nb_purchases"))


@report
def sales_rep_revenue(store: Store) -> DataFrame:
    """Header revenue credited to each support employee, highest first."""
    per_rep = _credited(store).groupBy("employee_id").agg(money(F.sum("spend")).alias("revenue"))
    names = store.employee.select("employee_id", full_name().alias("sales_rep"))
    return (per_rep.join(names, "employee_id")
            .orderBy(F.desc_nulls_last("revenue"), "employee_id").select("sales_rep", "revenue"))


SALES_REP_REVENUE_SQL = f"""
WITH {Q.SPEND}
SELECT e.first_name || ' ' || e.last_name AS sales_rep, CAST(sum(s.spend) AS DECIMAL(20,2)) AS revenue
FROM spend s JOIN employee e ON s.support_rep_id = e.employee_id
GROUP BY e.employee_id, e.first_name, e.last_name ORDER BY revenue DESC NULLS LAST, e.employee_id
"""


@report
def rep_portfolio(store: Store) -> DataFrame:
    """Per employee: assigned buyers, buying buyers, their revenue and revenue per buying buyer."""
    per_buyer = (store.invoices("customer_id", "total").where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id").agg(F.sum("total").alias("spend")))
    buyers = (store.buyer.select("customer_id", F.col("support_rep_id").alias("employee_id"))
              .where(F.col("employee_id").isNotNull())
              .join(per_buyer.withColumn("active", F.lit(True)), "customer_id", "left"))
    per_rep = buyers.groupBy("employee_id").agg(
        F.count(one()).alias("assigned_customers"), F.count("active").alias("active_customers"),
        F.sum("spend").alias("revenue"))
    out = store.employee.select("employee_id").join(per_rep, "employee_id", "left")
    return out.select(
        "employee_id", F.coalesce("assigned_customers", F.lit(0)).alias("assigned_customers"),
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
        rounded_ratio(F.coalesce("revenue", F.lit(0)), "active_customers").alias("revenue_per_active"))


REP_PORTFOLIO_SQL = f"""
WITH {Q.INVOICES},
pb AS (SELECT customer_id, sum(total) AS spend FROM inv WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT b.customer_id, b.support_rep_id, pb.customer_id IS NOT NULL AS active, pb.spend
      FROM buyer b LEFT JOIN pb ON b.customer_id = pb.customer_id),
r AS (SELECT support_rep_id, count(*) AS assigned_customers, count(*) FILTER (WHERE active) AS active_customers,
             coalesce(sum(spend), 0) AS revenue FROM b GROUP BY 1)
SELECT e.employee_id, coalesce(r.assigned_customers, 0) AS assigned_customers,
       coalesce(r.active_customers, 0) AS active_customers, CAST(coalesce(r.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       {Q.round_ratio('coalesce(r.revenue, 0)', 'coalesce(r.active_customers, 0)')} AS revenue_per_active
FROM employee e LEFT JOIN r ON e.employee_id = r.support_rep_id
"""


@report
def rep_monthly_rank(store: Store) -> DataFrame:
    """Each support employee's header revenue per month and rank among employees that month."""
    inv = store.invoices("customer_id", "invoice_date", "total").where(F.col("customer_id").isNotNull())
    per = inv.groupBy("customer_id", month_label().alias("date_month")).agg(F.sum("total").alias("revenue"))
    reps = (store.buyer.select("customer_id", F.col("support_rep_id").alias("employee_id"))
            .join(store.employee.select("employee_id"), "employee_id", "left_semi"))
    credited = per.join(reps, "customer_id")
    monthly = credited.groupBy("employee_id", "date_month").agg(money(F.sum("revenue")).alias("revenue"))
    return rank_desc(monthly, "revenue", by=["date_month"], out="rank_in_month").select(
        "employee_id", "date_month", "revenue", "rank_in_month")


REP_MONTHLY_RANK_SQL = f"""
WITH {Q.INVOICES},
m AS (SELECT e.employee_id, strftime(i.invoice_date, '%Y-%m') AS date_month, CAST(sum(i.total) AS DECIMAL(20,2)) AS revenue
      FROM inv i JOIN buyer b ON i.customer_id = b.customer_id JOIN employee e ON b.support_rep_id = e.employee_id
      GROUP BY 1, 2)
SELECT employee_id, date_month, revenue,
       rank() OVER (PARTITION BY date_month ORDER BY revenue DESC NULLS LAST) AS rank_in_month FROM m
"""


@report
def rep_hierarchy_revenue(store: Store) -> DataFrame:
    """Per employee: depth in the reporting tree, team size and revenue of self plus all reports."""
    own = _credited(store).groupBy("employee_id").agg(F.sum("spend").alias("own"))
    staff = store.employee.select("employee_id", "reports_to")
    own_all = staff.select("employee_id").join(own, "employee_id", "left").select(
        "employee_id", F.coalesce("own", F.lit(0)).alias("own"))
    summed = roll_up(staff.join(own_all, "employee_id"), "employee_id", "reports_to", "own")
    return summed.join(own_all, "employee_id").select(
        "employee_id", F.col("depth").cast("int").alias("depth"), F.col("below").alias("team_size"),
        money("own").alias("own_revenue"), money("total").alias("team_revenue"))


REP_HIERARCHY_REVENUE_SQL = f"""
WITH RECURSIVE {Q.SPEND},
own AS (SELECT e.employee_id, coalesce(sum(s.spend), 0) AS own
        FROM employee e LEFT JOIN spend s ON s.support_rep_id = e.employee_id GROUP BY 1),
up(employee_id, ancestor, distance) AS (
  SELECT e.employee_id, m.employee_id, 1 FROM employee e JOIN employee m ON e.reports_to = m.employee_id
  UNION
  SELECT u.employee_id, m.employee_id, u.distance + 1
  FROM up u JOIN employee a ON u.ancestor = a.employee_id JOIN employee m ON a.reports_to = m.employee_id
  WHERE u.distance < (SELECT count(*) FROM employee)),
links AS (SELECT employee_id, ancestor, min(distance) AS distance FROM up GROUP BY 1, 2),
loops AS (SELECT DISTINCT employee_id FROM links WHERE employee_id = ancestor
          UNION SELECT l.employee_id FROM links l JOIN links c ON l.ancestor = c.employee_id AND c.employee_id = c.ancestor),
dep AS (SELECT employee_id, max(distance) AS depth FROM links GROUP BY 1),
team AS (SELECT l.ancestor AS employee_id, count(*) AS team_size, sum(o.own) AS team_own
         FROM links l JOIN own o ON l.employee_id = o.employee_id WHERE l.employee_id <> l.ancestor GROUP BY 1)
SELECT o.employee_id,
       CAST(CASE WHEN o.employee_id IN (SELECT employee_id FROM loops) THEN NULL ELSE coalesce(d.depth, 0) END AS INT) AS depth,
       coalesce(t.team_size, 0) AS team_size, CAST(o.own AS DECIMAL(20,2)) AS own_revenue,
       CAST(o.own + coalesce(t.team_own, 0) AS DECIMAL(20,2)) AS team_revenue
FROM own o LEFT JOIN dep d ON o.employee_id = d.employee_id LEFT JOIN team t ON o.employee_id = t.employee_id
"""


# A candidate's new places are listed in runs of so many.
RUN = 10_000


def _placed(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` plus ``place``: 1, 2, 3 and so on in ``order``."""
    return running_total(rows.withColumn("_none", F.lit(0)), "_none", order, "_sum", "place").drop("_none", "_sum")


@report
def rep_assignment(store: Store) -> DataFrame:
    """Give every buyer whom no employee serves to an employee who serves some, always to the one with the fewest buyers.

    Handing buyers out one at a time fills places in a fixed order: by how many buyers the employee has before, then by
    employee id.  So the places are listed up to the level that the last buyer reaches, numbered like the buyers, and joined.
    """
    buyers = store.buyer.select("customer_id", "support_rep_id")
    reps = store.employee.select(F.col("employee_id").alias("support_rep_id"))
    unserved = cut_lineage(_placed(buyers.join(reps, "support_rep_id", "left_anti"), F.asc("customer_id")))
    served = buyers.groupBy("support_rep_id").agg(F.count(one()).alias("load"))
    candidates = served.join(reps, "support_rep_id").select(F.col("support_rep_id").alias("employee_id"), "load")

    # The first n candidates by load share all new buyers if lifting them to the load of the n-th takes no more than there are.
    loads = cut_lineage(running_total(candidates, "load", [F.asc("load"), F.asc("employee_id")], "loads", "n"))
    new = unserved.count()
    sharing = loads.where(F.col("n") * F.col("load") - F.col("loads") <= new)
    last = sharing.orderBy(F.desc("n")).limit(1).select(F.call_function("div", F.col("loads") + new, F.col("n"))).scalar()
    runs = sharing.select("employee_id", last.alias("last"), F.explode(F.sequence("load", last, F.lit(RUN))).alias("first")).repartition("employee_id", "first")
    places = runs.select("employee_id", F.explode(F.sequence("first", F.least("last", F.col("first") + RUN - 1))).alias("before"))
    return unserved.join(_placed(places, F.asc("before"), F.asc("employee_id")), "place").select(
        "customer_id", F.col("support_rep_id").alias("old_rep_id"), "employee_id", (F.col("before") + 1).alias("buyers_served"))


REP_ASSIGNMENT_SQL = """
WITH u AS (SELECT customer_id, support_rep_id AS old_rep_id, row_number() OVER (ORDER BY customer_id) AS place
           FROM buyer WHERE support_rep_id IS NULL OR support_rep_id NOT IN (SELECT employee_id FROM employee)),
c AS (SELECT e.employee_id, count(*) AS load FROM buyer b JOIN employee e ON b.support_rep_id = e.employee_id GROUP BY 1),
p AS (SELECT employee_id, before, row_number() OVER (ORDER BY before, employee_id) AS place
      FROM (SELECT employee_id, unnest(generate_series(load, load + (SELECT count(*) FROM u))) AS before FROM c))
SELECT u.customer_id, u.old_rep_id, p.employee_id, p.before + 1 AS buyers_served FROM u JOIN p ON u.place = p.place
"""
