"""Small hand-built stores for edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from encore.sources.schemas import TABLE_SCHEMAS
from encore.sources.store import Store


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def rows(name: str, records: list[dict]):
    fields = [f.name for f in TABLE_SCHEMAS[name].fields]
    unknown = {k for r in records for k in r} - set(fields)
    assert not unknown, f"unknown columns {unknown}"
    return [tuple(r.get(f) for f in fields) for r in records]


def store(spark, **tables: list[dict]) -> Store:
    frames = {name: spark.createDataFrame(rows(name, recs), TABLE_SCHEMAS[name]) for name, recs in tables.items()}
    return Store.from_frames(spark, **frames)


def invoice(i, customer=None, date="2024-01-15 10:00:00", total=None, **extra):
    base = {"invoice_id": i, "customer_id": customer, "invoice_date": T(date), "total": D(total),
            "loaded_at": T(date)}
    base.update(extra)
    return base


def line(i, inv, track, price, qty=1):
    return {"invoice_line_id": i, "invoice_id": inv, "track_id": track, "unit_price": D(price), "quantity": qty}


def buyer(i, first="Ann", last="Lee", country="Canada", city="Toronto", rep=None):
    return {"customer_id": i, "first_name": first, "last_name": last, "country": country, "city": city,
            "support_rep_id": rep}


def track(i, name="Song", album=None, genre=None, price="0.99"):
    return {"track_id": i, "name": name, "album_id": album, "genre_id": genre, "unit_price": D(price),
            "media_type_id": 1, "milliseconds": 1000, "bytes": 10}
