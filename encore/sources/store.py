"""The store: its raw tables as lazy DataFrames, read with declared schemas.

Tables are read on first use, so a report that needs two tables touches only
two files.  Reading checks the stored Parquet schema against the declared one
(footer only, no data scan) and fails on a missing column or a wrong type
instead of silently reading NULLs.

The two fact tables arrive with repeated deliveries.  ``invoices`` and
``lines`` give them with each key once.  Repeats are exact copies, so keeping
any one row per key is exact, and grouping on the single key column is the
cheapest way to do it: one hash shuffle of only the columns the report uses.

Hardly any two order lines are copies, so a task must remember nearly every line it has seen.  The lines of
a large store are therefore dealt to as many tasks as their number asks for before copies are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.checkpoints import cut_lineage
from encore.sources.schemas import TABLE_SCHEMAS, TABLES


# Order lines of a large store that one task gets where it must remember them.
TASK_LINES = 500_000


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found, declared=None) -> None:
    """Raise SchemaMismatch unless every declared column is present with its declared type."""
    declared = declared or TABLE_SCHEMAS[name]
    stored = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = stored.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"{field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str, validate: bool = True) -> DataFrame:
    """Read one store table with its declared schema."""
    location = table_path(path, name)
    if validate:
        check_schema(name, spark.read.parquet(location).schema)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)


class Store:
    """The store tables.

    Build one with :func:`load_store` from a folder of Parquet files, or with
    :meth:`from_frames` from DataFrames that already carry the declared columns.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, validate: bool = True):
        self.spark = spark
        self.path = path
        self.validate = validate
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._written: dict[str, DataFrame] | None = None
        self._line_tasks: int | None = None
        self._lock = Lock()

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Store":
        missing = [t for t in TABLE_SCHEMAS if t not in frames]
        for name in missing:
            frames[name] = spark.createDataFrame([], TABLE_SCHEMAS[name])
        ordered = {}
        for name, df in frames.items():
            ordered[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields])
        return cls(spark, frames=ordered)

    def sharing(self) -> "Store":
        """The same store for several reports in a row: relations that more than one of them needs are written once."""
        shared = Store(self.spark, self.path, self._frames, self.validate)
        shared._line_tasks = self._line_tasks
        shared._written = {}
        return shared

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The relation ``name``: as ``build`` gives it, or written at first use where the store is shared by several reports."""
        if self._written is None:
            return build()
        with self._lock:
            if name not in self._written:
                self._written[name] = cut_lineage(build())
            return self._written[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"store has no table {name}")
            self._frames[name] = read_table(self.spark, self.path, name, self.validate)
        return self._frames[name]

    # Raw tables, repeats included.
    @property
    def invoice(self) -> DataFrame:
        return self.table("invoice")

    @property
    def invoice_line(self) -> DataFrame:
        return self.table("invoice_line")

    @property
    def buyer(self) -> DataFrame:
        return self.table("buyer")

    @property
    def employee(self) -> DataFrame:
        return self.table("employee")

    @property
    def track(self) -> DataFrame:
        return self.table("track")

    @property
    def album(self) -> DataFrame:
        return self.table("album")

    @property
    def artist(self) -> DataFrame:
        return self.table("artist")

    @property
    def genre(self) -> DataFrame:
        return self.table("genre")

    @property
    def media_type(self) -> DataFrame:
        return self.table("media_type")

    def invoices(self, *columns: str | Column) -> DataFrame:
        """Each invoice once, projected to ``invoice_id`` plus ``columns``."""
        return _once(self.invoice, "invoice_id", columns)

    def lines(self, *columns: str | Column) -> DataFrame:
        """Each order line once, projected to ``invoice_line_id`` plus ``columns``."""
        return self._lines_once(["invoice_line_id", *[c for c in columns if not (isinstance(c, str) and c == "invoice_line_id")]])

    def _lines_once(self, columns: Iterable[str | Column]) -> DataFrame:
        """``columns`` of each order line once."""
        return self._dealt(self.invoice_line.select(*columns), "invoice_line_id").dropDuplicates(["invoice_line_id"])

    def _dealt(self, lines: DataFrame, *keys: str) -> DataFrame:
        """``lines`` of a large store dealt by ``keys`` to as many tasks as there are lines for; else as they are."""
        if self._line_tasks is None:
            self._line_tasks = -(-self.invoice_line.count() // TASK_LINES)
        return lines.repartition(self._line_tasks, *keys) if self._line_tasks > 1 else lines

    def matched(self, lines: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """``lines`` joined to ``table`` on ``key``; in a large store, in at least as many tasks as there are lines for.

        There a task keeps its rows of ``table`` in memory and lets the lines pass by, so it need not sort them.  Equal
        keys are in one task afterwards, where lines can be grouped by ``key`` and others without another shuffle.
        """
        dealt = self._dealt(table, key)
        return lines.join(dealt if dealt is table else dealt.hint("shuffle_hash"), key, how)

    def lines_by_invoice(self, *columns: str | Column) -> DataFrame:
        """Each order line once, with its ``invoice_id``, ``invoice_line_id`` and ``columns``.

        Repeats of a line are exact copies sharing ``invoice_line_id``, so the
        de-duplication shuffles by line id: one invoice holding a large share of
        all lines is spread over every task.  Per-invoice aggregates combine
        map-side; line-level joins to :meth:`invoices` shuffle by invoice_id, where
        adaptive execution splits a skewed invoice partition.
        """
        cols = ["invoice_id", "invoice_line_id", *[c for c in columns if c not in ("invoice_id", "invoice_line_id")]]
        return self._lines_once(cols)

    def basket_lines(self) -> DataFrame:
        """``invoice_id`` and ``track_id`` of the order lines whose invoice exists, copies included.

        Equal rows are in one task, where copies can be dropped without another shuffle.
        """
        # A task keeps its invoice ids in memory and lets the lines pass by, so it need not sort them.
        known = self.invoice.select("invoice_id").hint("shuffle_hash")
        lines = self.invoice_line.select("invoice_id", "track_id").join(known, "invoice_id", "left_semi")
        return self._dealt(lines, "invoice_id", "track_id")

    def between(self, start, end) -> "Store":
        """The store cut to invoices with ``start <= invoice_date < end`` and their lines."""
        inside = self.invoice.where((F.col("invoice_date") >= F.lit(start)) & (F.col("invoice_date") < F.lit(end)))
        ids = inside.select("invoice_id")
        lines = self.invoice_line.join(ids.distinct(), "invoice_id", "left_semi")
        frames = {name: self.table(name) for name in TABLES} | {n: t for n, t in self._frames.items() if n not in TABLES}
        frames["invoice"] = inside
        frames["invoice_line"] = lines
        return Store(self.spark, frames=frames)


def _once(df: DataFrame, key: str, columns: Iterable[str | Column]) -> DataFrame:
    cols = [key, *[c for c in columns if not (isinstance(c, str) and c == key)]]
    return df.select(*cols).dropDuplicates([key])


def load_store(spark: SparkSession, path: str, validate: bool = True) -> Store:
    """The store whose tables are ``{path}/{table}.parquet``."""
    return Store(spark, path=path, validate=validate)
