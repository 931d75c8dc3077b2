"""Hard negatives for contrastive training, by a secondary sort of scored pairs.

A training example is an anchor, a positive (a near row with the anchor's label) and negatives: rows of other labels
that score almost as high as the positive, but not so high that their label is in doubt.  A row's score is its
inner product with the anchor; higher scores come first, ties by the smaller id.

1. Anchors and rows are cut into blocks of a fixed number of vector components.  Every pair of an anchor block and a
   row block is one group of a shuffle, which scores its pairs as one matrix product, a tile at a time.
2. The first run finds each anchor's positives.  A positive's score opens a window of scores for its
   negatives.  The second run keeps what may be used: from every block the first few rows of each window.
3. Positives and negatives are dealt by anchor and sorted by (anchor, descending score, kind, id).  One pass
   reads them in that order: a positive opens its window, later rows fall into the open windows until these are full.
   Nothing is kept but the open windows, so an anchor may have any number of rows.

Rows with a null id, label or vector, or with a null or non-finite component, take no part.  Of rows that share an id, the
one with the smallest label, then vector, counts.  Where vectors differ in length, the missing components are 0.
Anchors without positives or without fitting negatives return nothing, as does an empty table.  Sums are exact for whole numbers up to 2^53.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import read_table
from encore.sources.checkpoints import cut_lineage

POSITIVES, NEGATIVES = 5, 3
#: Least and greatest score of a negative, in percent of the positive's score.
LOW, HIGH = 50, 95
#: Vector components in one block of rows or anchors.
BLOCK_VALUES = 1 << 20
#: Pairs that are scored at once.
TILE = 1 << 20

FOUND = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score double, negative_score double"
_PAIR = pa.schema([("anchor_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
_PAIR_DDL = "anchor_id bigint, id bigint, score double"


def usable(rows: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that take part, each id once."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select("id", "label", F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite)
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")


def _sizes(lists: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(lists.combine_chunks().value_lengths())


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix with ``width`` columns, filled up with zeros."""
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < _sizes(lists)[:, None]] = np.asarray(lists.combine_chunks().flatten())
    return matrix


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of all anchors (a slice of them at a time) with all rows, which come by id, and the rows' ids and labels."""
    rows = rows.sort_by("id")
    width = max(int(_sizes(t["vector"]).max(initial=0)) for t in (anchors, rows))
    left, right = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    step = max(1, TILE // max(1, len(ids)))
    for low in range(0, len(left), step):
        part = slice(low, low + step)
        yield part, left[part] @ right.T, ids, labels


def _first(scores: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``many`` highest finite scores of each row, ties to the lower column."""
    if scores.shape[1] > many:
        least = np.partition(scores, -many, axis=1)[:, -many, None]
        row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    return row[nth < many], column[nth < many]


def _near_positives(many: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The first rows with each anchor's own label."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        own_id, own_label = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
        for part, scores, ids, labels in _tiles(anchors, rows):
            scores[(labels != own_label[part, None]) | (ids == own_id[part, None])] = -np.inf
            row, column = _first(scores, many)
            found.append(pa.table([own_id[part][row], ids[column], scores[row, column]], schema=_PAIR))
        return pa.concat_tables(found) if found else _PAIR.empty_table()

    return find


def _near_negatives(many: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The first rows of other labels in each window of an anchor; a row in several windows comes once."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        own_id, own_label = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
        count = _sizes(anchors["opened"])
        opened = _matrix(anchors["opened"], int(count.max(initial=0)))
        for part, scores, ids, labels in _tiles(anchors, rows):
            scores[labels == own_label[part, None]] = -np.inf
            used = np.zeros(scores.shape, bool)
            for k in range(opened.shape[1]):
                positive = opened[part, k, None]
                inside = (positive * low <= scores * 100) & (scores * 100 <= positive * high) & (k < count[part, None])
                used[_first(np.where(inside, scores, -np.inf), many)] = True
            row, column = np.nonzero(used)
            found.append(pa.table([own_id[part][row], ids[column], scores[row, column]], schema=_PAIR))
        return pa.concat_tables(found) if found else _PAIR.empty_table()

    return find


def _scored(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], find: Callable) -> DataFrame:
    """What ``find`` returns for every pair of an anchor block and a row block."""
    def block(key: str, many: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(many)).cast("int")

    def every(many: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(many - 1)))

    left = anchors.select("*", block("anchor_id", blocks[0]).alias("a")).select("*", every(blocks[1]).alias("r"))
    right = rows.select("*", block("id", blocks[1]).alias("r")).select("*", every(blocks[0]).alias("a"))
    # Both sides come from one table; new names for their columns keep them apart.
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)
    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(find, _PAIR_DDL)


def _windows(many: int, low: int, high: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over sorted pairs that gives each positive its first negatives."""
    names = [c.split()[0] for c in FOUND.split(", ")]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()], strict=True)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            rows = []
            for own, score, negative, other in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "negative", "id")), strict=True):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    positive, best, given = window
                    if given < many and best * low <= score * 100 <= best * high:
                        window[2] += 1
                        rows.append((own, positive, given + 1, other, best, score))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return read


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH, block_values: int = BLOCK_VALUES) -> DataFrame:
    """For each anchor and positive, the ``rank``-th hardest negatives with both scores.

    ``rows`` has ``id`` (whole number), ``label`` (whole number) and ``vector``; ``anchor`` is true for the rows to find negatives for.
    """
    rows = cut_lineage(usable(rows))
    anchors = rows.where(anchor).withColumnRenamed("id", "anchor_id")
    total, width, asked = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count(F.when(anchor, 1))).head()
    blocks = tuple(max(1, math.ceil(n * max(1, width) / block_values)) for n in (asked, total))

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = _scored(anchors, rows, blocks, _near_positives(positives)).withColumn("nth", F.row_number().over(first))
    near = cut_lineage(near.where(F.col("nth") <= positives).drop("nth"))
    opened = near.groupBy("anchor_id").agg(F.collect_set("score").alias("opened"))
    far = _scored(anchors.join(opened, "anchor_id"), rows, blocks, _near_negatives(negatives, low, high))

    pairs = near.withColumn("negative", F.lit(False)).unionByName(far.withColumn("negative", F.lit(True)))
    dealt = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return dealt.mapInArrow(_windows(negatives, low, high), FOUND)


def hard_negative_report(spark: SparkSession, path: str) -> DataFrame:
    """Hard negatives of every fiftieth vector among all vectors, compared in steps of 1/256.

    Every seventh label is moved to the next class first, which stands for labels that are wrong.
    """
    table = read_table(spark, path, "embeddings").where("label IS NOT NULL")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = table.where(finite).select(F.col("vec_id").alias("id"), label.cast("bigint").alias("label"), steps.alias("vector"))
    found = hard_negatives(rows, F.col("id") % 50 == 0)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("bigint").alias("positive_score"),
                        F.col("negative_score").cast("bigint").alias("negative_score"))
