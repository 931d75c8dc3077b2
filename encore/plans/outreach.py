"""Buyers for campaigns, and sales for people outside the company."""

from __future__ import annotations

import hashlib
import random
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.measures import money, month_label, place_name
from encore.operators.joins import lookup_join
from encore.operators.running import running_total
from encore.plans.base import report
from encore.plans.common import one
from encore.plans.customers import segment_of
from encore.sources.checkpoints import kept_folder, replace_table
from encore.sources.store import Store, load_store

#: Session setting with the secret behind buyer codes.  Spark hides the values of settings with such names in its logs.
SECRET_SETTING = "spark.encore.extract.secret"


@report
def campaign_groups(store: Store, control: int = 10, seed: int = 1, medium: str = "39.00", high: str = "45.00") -> DataFrame:
    """Split all buyers into a campaign group and a control group of ``control`` percent that is like it.

    Buyers are lined up by country and spend segment, in random order inside each.  A buyer is in control where the count
    of ``control`` percent of the line, from a random start, reaches a new whole number.  So every stretch of the line, each
    country and segment among them, has its share rounded up or down, and every buyer is equally likely to be chosen.
    """
    spend = store.invoices("customer_id", "total").where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(one()).alias("purchases"), money(F.sum("total")).alias("spend"))
    segment = segment_of(F.col("spend"), F.lit(medium).cast("decimal(20,2)"), F.lit(high).cast("decimal(20,2)"))
    buyers = store.buyer.select("customer_id", place_name("country").alias("country")).join(spend, "customer_id", "left").select(
        "customer_id", "country", F.when(F.col("purchases") > 0, segment).alias("segment"))
    # A keyed digest has no pattern in common with the ids, nor with the order under another seed.
    shuffled = buyers.withColumn("_random", F.sha2(F.concat_ws(":", F.lit(str(seed)), "customer_id"), 256))
    order = [F.asc(c) for c in ("country", "segment", "_random", "customer_id")]
    lined = running_total(shuffled.withColumn("_one", F.lit(1)), "_one", order, "_count", "_place")
    start = random.Random(seed).randrange(100)
    chosen = F.pmod(F.col("_place") * control + start, F.lit(100)) < control
    return lined.select("customer_id", "country", "segment", F.when(chosen, "control").otherwise("campaign").alias("campaign_group"))


def keyed_code(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a value's text, in hex: nobody without the secret can work it out or test a guess."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value.cast("string"), "UTF-8")), 256))), 256)


@report
def anonymous_lines(store: Store, secret: bytes, k: int = 10) -> DataFrame:
    """Every distinct order line with a code for its buyer, the month of sale, and a place that at least ``k`` buyers share.

    A city is shown if ``k`` buyers in the extract live there.  Of the others, the country is shown if ``k`` buyers in the extract
    have that country and no city shown.  What a missing invoice or buyer would tell is NULL.
    """
    lines = store.lines("invoice_id", "track_id", "unit_price", "quantity")
    sales = store.invoices("customer_id", "invoice_date")
    sold = sales.join(store.invoice_line.select("invoice_id"), "invoice_id", "left_semi").select("customer_id").distinct()
    buyers = store.buyer.select("customer_id", place_name("country").alias("country"), place_name("city").alias("city")).join(sold, "customer_id", "left_semi")

    def shared(places: DataFrame, *keys: str) -> DataFrame:
        return places.groupBy(*keys).agg(F.count(one()).alias("sharing")).where(F.col("sharing") >= k).drop("sharing")

    cities = shared(buyers.where("city IS NOT NULL"), "country", "city").withColumn("shown_city", F.col("city"))
    placed = lookup_join(buyers, cities, ["country", "city"], "left")
    countries = shared(placed.where("shown_city IS NULL"), "country").withColumn("shown_country", F.col("country"))
    placed = lookup_join(placed, countries, "country", "left")
    coded = placed.select("customer_id", keyed_code(F.col("customer_id"), secret).alias("buyer_code"),
                          F.when(F.col("shown_city").isNotNull(), F.col("country")).otherwise(F.col("shown_country")).alias("country"),
                          F.col("shown_city").alias("city"))
    sales = lookup_join(sales.select("invoice_id", "customer_id", month_label().alias("sale_month")), coded, "customer_id", "left")
    return lookup_join(lines, sales, "invoice_id", "left").select(
        "buyer_code", "sale_month", "country", "city", "track_id", "unit_price", "quantity")


def extract_secret(spark: SparkSession) -> bytes:
    """The secret in the session's settings; a new one is put there if there is none, and lasts as long as the session."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    return spark.conf.get(SECRET_SETTING).encode()


def anonymous_sales_extract(spark: SparkSession, path: str) -> DataFrame:
    """Write the extract of the store at ``path`` in place of the earlier one, and read it.

    Set ``spark.encore.extract.secret`` to give buyers the same codes in every session.
    """
    rows = anonymous_lines(load_store(spark, path), secret=extract_secret(spark))
    return replace_table(rows, kept_folder(spark, "anonymous-sales", path))
