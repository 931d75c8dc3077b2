"""Joins of a large fact table to a lookup table, safe against hot keys.

Two strategies, picked per call:

* **Broadcast** when the lookup side provably holds at most ``max_rows`` rows.
  The proof is a bounded count, ``limit(max_rows + 1).count()``, which stops
  reading after ``max_rows + 1`` rows.  No shuffle of the fact table at all.
  Rows with arrays or maps can be of any width, so their number proves nothing; Spark broadcasts them by their size only.
* **Shuffle join** otherwise.  Each lookup row is sent once; adaptive execution
  splits the partition of a key that holds a large share of the fact rows.

A left join keeps fact rows without a key.  In a shuffle they would all meet in one task, so they are spread by a hash of
their columns; they match nothing wherever they are.

Where adaptive execution is off, ``salts`` spreads hot keys instead: each lookup row
is copied to so many buckets, and each fact row goes to one of them by a hash of its
own columns, the same after a lost executor as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_SALTS = 1
# Fact rows without a key are dealt to so many groups.
NULL_SPREAD = 4096


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _condition(left: DataFrame, right: DataFrame, pairs, null_safe: bool) -> Column:
    cond = None
    for lk, rk in pairs:
        c = left[lk].eqNullSafe(right[rk]) if null_safe else (left[lk] == right[rk])
        cond = c if cond is None else (cond & c)
    return cond


def lookup_join(fact: DataFrame, dim: DataFrame, keys: str | Sequence[str], how: str = "inner",
                *, null_safe: bool = False, spread: Sequence[str] | None = None,
                max_rows: int | None = DEFAULT_BROADCAST_ROWS, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``fact`` to ``dim`` on shared key columns; ``dim`` must be unique on them.

    ``how`` is ``inner`` or ``left``.  The result has the key columns once,
    then the other fact columns, then the other dim columns, as with a join on
    column names.  ``spread`` names the fact columns hashed to pick a salt
    (all fact columns by default), where ``salts`` is above 1.  ``max_rows=None`` skips the broadcast check,
    for lookup sides that are themselves expensive to compute; Spark's adaptive
    execution can still broadcast such a side once its real size is known.
    """
    keys = _as_list(keys)
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    wide = any(isinstance(field.dataType, (ArrayType, MapType)) for field in dim.schema.fields)
    small = max_rows is not None and not wide and fits(dim, max_rows)
    if small and not null_safe:
        return fact.join(F.broadcast(dim), keys, how)
    right = dim.select(*[F.col(c).alias(f"_lk_{c}") if c in keys else F.col(c) for c in dim.columns])
    pairs = [(k, f"_lk_{k}") for k in keys]
    if small:
        left, right = fact, F.broadcast(right)
        cond = _condition(left, right, pairs, null_safe)
    elif salts <= 1 and how == "left" and not null_safe:
        no_key = F.greatest(*[F.col(k).isNull().cast("int") for k in [*keys, keys[0]]])
        left = fact.withColumn("_alone", F.when(no_key == 1, F.pmod(F.xxhash64(*fact.columns), F.lit(NULL_SPREAD)) + 2).otherwise(F.lit(1)))
        # The right side's value is computed from its key: a plain 1 would be optimised out of the shuffle.
        right = right.withColumn("_lk__alone", F.xxhash64(pairs[0][1]) % 1 + 1)
        cond = _condition(left, right, pairs, null_safe) & (left["_alone"] == right["_lk__alone"])
    elif salts <= 1:
        left = fact
        cond = _condition(left, right, pairs, null_safe)
    else:
        spread_cols = list(spread) if spread else fact.columns
        left = fact.withColumn("_salt", F.pmod(F.xxhash64(*spread_cols), F.lit(salts)).cast("int"))
        right = right.withColumn("_lk__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        cond = _condition(left, right, pairs, null_safe) & (left["_salt"] == right["_lk__salt"])
    joined = left.join(right, cond, how)
    other_fact = [c for c in fact.columns if c not in keys]
    other_dim = [c for c in dim.columns if c not in keys]
    return joined.select(*[left[k] for k in keys], *other_fact, *other_dim)
