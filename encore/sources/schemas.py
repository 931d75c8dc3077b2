"""Declared schemas of the store tables.

Money is exact ``decimal(10,2)`` and times are zone-free ``timestamp_ntz``,
so nothing is rounded through binary floats or shifted by a session time zone.
The first column of every table is its key.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# Sums and other money results: ten more digits than the stored amounts.
MONEY_SUM = T.DecimalType(20, 2)

_L, _S, _I, _TS = T.LongType(), T.StringType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "invoice": _schema(
        ("invoice_id", _L), ("customer_id", _L), ("invoice_date", _TS),
        ("billing_address", _S), ("billing_city", _S), ("billing_state", _S),
        ("billing_country", _S), ("billing_postal_code", _S), ("total", MONEY),
        ("loaded_at", _TS),
    ),
    "invoice_line": _schema(
        ("invoice_line_id", _L), ("invoice_id", _L), ("track_id", _L),
        ("unit_price", MONEY), ("quantity", _I),
    ),
    "buyer": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("company", _S),
        ("address", _S), ("city", _S), ("state", _S), ("country", _S),
        ("postal_code", _S), ("phone", _S), ("email", _S), ("support_rep_id", _L),
    ),
    "employee": _schema(
        ("employee_id", _L), ("last_name", _S), ("first_name", _S), ("title", _S),
        ("reports_to", _L), ("birth_date", _TS), ("hire_date", _TS), ("city", _S),
        ("country", _S), ("email", _S),
    ),
    "track": _schema(
        ("track_id", _L), ("name", _S), ("album_id", _L), ("media_type_id", _I),
        ("genre_id", _L), ("composer", _S), ("milliseconds", _I), ("bytes", _L),
        ("unit_price", MONEY),
    ),
    "album": _schema(("album_id", _L), ("title", _S), ("artist_id", _L)),
    "artist": _schema(("artist_id", _L), ("name", _S)),
    "genre": _schema(("genre_id", _L), ("name", _S)),
    "media_type": _schema(("media_type_id", _L), ("name", _S)),
}

# The eight tables that every load brings; the short fixed list of media types is kept by hand.
TABLES: tuple[str, ...] = tuple(name for name in TABLE_SCHEMAS if name != "media_type")

# Foreign keys: (table, column) -> (referenced table, referenced key).
REFERENCES: dict[tuple[str, str], tuple[str, str]] = {
    ("invoice", "customer_id"): ("buyer", "customer_id"),
    ("invoice_line", "invoice_id"): ("invoice", "invoice_id"),
    ("invoice_line", "track_id"): ("track", "track_id"),
    ("buyer", "support_rep_id"): ("employee", "employee_id"),
    ("employee", "reports_to"): ("employee", "employee_id"),
    ("track", "album_id"): ("album", "album_id"),
    ("track", "genre_id"): ("genre", "genre_id"),
    ("album", "artist_id"): ("artist", "artist_id"),
}
