"""Ranked full-text search: the documents that match each query's words best, exactly.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.  A word weighs more the
fewer documents have it.  A document's score adds up, over the query's distinct words, the weight times a whole number that
grows with the word's count but less and less, and is lower in documents longer than the average.

1. One run over the documents counts the words that queries use, and the length in words.  The counts are
   written, as all that follows reads them.  Lengths and document frequencies are added up over all documents.
2. Every task indexes its documents, a segment of them at a time.  A segment's documents are clustered by
   the documents most like them, so that every word's posting list runs from cluster to cluster.  Lists are cut
   into blocks; a block keeps, for each word, the most that any of its documents gets for it.
3. No document of a block can score more than the query gets from these maxima.  A query opens its most promising blocks
   first and skips a block only if that bound is below the score of the worst result it has.  Lists of
   frequent words are left out where documents that have none of the query's other words cannot reach that score.  Results
   are carried from segment to segment, and the first segments are small, so most lists are soon skipped.
4. Every task returns its best documents for each query; the best of these are the result.

Many queries are answered in several passes, so what travels to the tasks is bounded whatever their number.

Queries that share an id, null included, are one query with the words of all their texts.  A query without words finds
nothing, and a null or empty text has no words.  Documents with a null id count in the statistics but are not
returned; rows that share an id are documents of their own.  Long texts are read in parts, so memory does not grow with them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.hashing import BATCH_BYTES, word_hashes
from encore.llm.tables import read_table
from encore.sources.checkpoints import cut_lineage

RESULTS = 50
#: How much of a document's length counts, in percent, and how slowly repeated words lose value.
LENGTH_SHARE, SATURATION = 50, 20
#: Characters of queries that are answered in one pass over the documents.
PASS_CHARS = 400_000
#: Documents in one block of a posting list.
BLOCK = 32
#: Counts held at once in one segment's table of documents and words, and documents in a task's first segment.
SEGMENT_CELLS, FIRST_SEGMENT = 1 << 23, 128
#: Cells of a block table that are filled together, few enough for the processor's cache.
CACHE_CELLS = 1 << 18

_GAP = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]")
_SEPARATORS = np.array([bool(_GAP.match(bytes([c]))) for c in range(256)])
_COUNTED = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
_HIT = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _parts(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts as bytes with their places, in groups of a bounded size; long texts are cut between words."""
    rows, group, size = [], [], 0
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        start = 0
        while start < len(data):
            gap = _GAP.search(data, start + BATCH_BYTES)
            end = gap.start() if gap else len(data)
            rows.append(row)
            group.append(data[start:end])
            size += end - start
            start = end
            if size >= BATCH_BYTES:
                yield rows, group
                rows, group, size = [], [], 0
    if group:
        yield rows, group


def _count(vocabulary: np.ndarray) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Length of every document and its counts of the words in ``vocabulary`` (sorted hashes)."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, keys, counts = np.zeros(len(frame), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for rows, group in _parts(frame["text"]):
                words, offsets = word_hashes(group, _SEPARATORS)
                sizes = np.diff(offsets)
                np.add.at(length, rows, sizes)
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[place] == words
                key, count = np.unique((np.repeat(rows, sizes) * len(vocabulary) + place)[known], return_counts=True)
                keys.append(key)
                counts.append(count)
            key, part = np.unique(np.concatenate(keys), return_inverse=True)
            count = np.bincount(part, np.concatenate(counts), len(key)).astype(np.int32)
            cuts = np.searchsorted(key, np.arange(1, len(frame)) * len(vocabulary))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_terms": length,
                                "terms": np.split((key % len(vocabulary)).astype(np.int32), cuts), "counts": np.split(count, cuts)})

    return run


class Segment:
    """Some documents, by likeness, and blocks of the posting lists of ``listed`` words with their highest values."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, listed: np.ndarray):
        # Every document joins the one it is most like among a few of them, its cluster's centre.
        unit = values / np.maximum(1, np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float32)
        centres = unit[::max(1, int(len(ids) ** 0.5))]
        order = np.argsort((unit @ centres.T).argmax(axis=1), kind="stable")
        self.ids, self.values = ids[order], values[order]
        word, self.docs = np.nonzero(self.values[:, listed].T)
        lists = np.searchsorted(word, np.arange(len(listed) + 1))
        self.starts = np.flatnonzero((np.arange(len(word)) - lists[word]) % BLOCK == 0)
        self.ends = np.append(self.starts[1:], len(word))
        #: The blocks of word w are those from first[w] to last[w].
        self.first, self.last = np.zeros((2, values.shape[1]), np.int64)
        blocks = np.searchsorted(self.starts, lists)
        self.first[listed], self.last[listed] = blocks[:-1], blocks[1:]
        self.highest = self.values[self.docs[self.starts]]
        step = max(1, CACHE_CELLS // values.shape[1])
        for low in range(0, len(self.starts), step):
            starts, ends, highest = (a[low:low + step] for a in (self.starts, self.ends, self.highest))
            for nth in range(1, (ends - starts).max()):
                np.maximum(highest, self.values[self.docs[np.minimum(starts + nth, ends - 1)]], out=highest)

    def _score(self, blocks: np.ndarray, words: np.ndarray, weights: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the blocks' documents that were not ``seen`` yet."""
        new = np.zeros(len(self.ids), bool)
        new[self.docs[_ranges(self.starts[blocks], self.ends[blocks])]] = True
        new &= ~seen
        seen |= new
        docs = np.flatnonzero(new)
        return self.values[np.ix_(docs, words)].astype(np.int64) @ weights, self.ids[docs]

    def search(self, words: np.ndarray, weights: np.ndarray, opened: np.ndarray, best: tuple[np.ndarray, np.ndarray],
               many: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, highest first) with the documents in the lists of the ``opened`` words taken in."""
        blocks = _ranges(self.first[opened], self.last[opened])
        bounds = self.highest[np.ix_(blocks, words)].astype(np.int64) @ weights
        order = np.argsort(-bounds, kind="stable")
        blocks, bounds = blocks[order], bounds[order]
        seen = np.zeros(len(self.ids), bool)
        done, step = 0, max(1, many // BLOCK)
        while done < len(blocks):
            least = _least(best, many)
            open_ = np.searchsorted(-bounds, -least, "right")  # a bound equal to the worst score may hide a tie
            if open_ <= done:
                break
            upto = min(open_, done + step)
            scores, ids = self._score(blocks[done:upto], words, weights, seen)
            good = scores >= least
            scores, ids = np.append(best[0], scores[good]), np.append(best[1], ids[good])
            kept = np.lexsort((ids, -scores))[:many]
            best = scores[kept], ids[kept]
            done, step = upto, step * 4
        return best


def _least(best: tuple[np.ndarray, np.ndarray], many: int) -> int:
    """The lowest score that can still be among the ``many`` best."""
    return best[0][-1] if len(best[0]) == many else 1


def _needed(words: np.ndarray, gains: np.ndarray, least: int) -> np.ndarray:
    """The words of which a document must have one to score ``least``, if no word adds more than its gain."""
    order = np.argsort(-gains)
    without_better = np.cumsum(gains[order][::-1])[::-1]
    return words[order][without_better >= least]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to before its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int, many: int):
    """The best documents of one task for each query."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        size = FIRST_SEGMENT
        for batch in batches:
            low = 0
            while low < batch.num_rows:
                size = max(1, min(size, SEGMENT_CELLS // len(weights)))
                part = batch.slice(low, size)
                low, size = low + size, size * 2
                terms, counts = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64)
                sizes = part["terms"].value_lengths().to_numpy()
                length = LENGTH_SHARE * part["n_terms"].to_numpy() * documents // words + 100 - LENGTH_SHARE
                value = 1_000_000_000 * counts // (1000 * counts + SATURATION * np.repeat(length, sizes))
                values = np.zeros((part.num_rows, len(weights)), np.int32)
                values[np.repeat(np.arange(part.num_rows), sizes), terms] = value
                gains = values.max(axis=0) * weights
                opened = [_needed(q, gains[q], _least(b, many)) for q, b in zip(queries, best, strict=True)]
                segment = Segment(part["doc_id"].to_numpy(), values, np.unique(np.concatenate(opened)))
                best = [segment.search(q, weights[q], o, b, many) for q, o, b in zip(queries, opened, best, strict=True)]
        for query, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query, np.int32)), pa.array(ids), pa.array(scores)], schema=_HIT)

    return run


def _answer(docs: DataFrame, asked: list, many: int) -> DataFrame:
    """Results for ``asked``, rows of an id and its texts: ``query`` is the place in that list."""
    hashed = [np.unique(np.concatenate([word_hashes([t.encode("utf-8", "surrogatepass")], _SEPARATORS)[0] for t in row.texts])) for row in asked]
    vocabulary = np.unique(np.concatenate(hashed))
    queries = [np.searchsorted(vocabulary, h) for h in hashed]
    counted = cut_lineage(docs.mapInPandas(_count(vocabulary), _COUNTED))
    total = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).head()
    having = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each word of this pass at most
        having[row[0]] = row[1]
    weights = np.floor(1000 * np.log((2 * total[0] + 2) / (2 * having + 1))).astype(np.int64)
    some = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    hits = some.mapInArrow(_search(queries, weights, total[0], max(1, total[1]), many), "query int, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many)


def search(docs: DataFrame, queries: DataFrame, many: int = RESULTS, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``many`` best documents for every query (``item_id``, ``text``)."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    texts = queries.where("text IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    texts = texts.groupBy("item_id").agg(F.array_sort(F.collect_list("text")).alias("texts"))
    chars = texts.select(F.sum(F.aggregate("texts", F.lit(0).cast("bigint"), lambda n, t: n + F.length(t)))).head()[0] or 0
    parts = 1 + chars // pass_chars
    result = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for part in range(parts):
        asked = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").collect()
        asked = [row for row in asked if any(_GAP.sub(b"", t.encode("utf-8", "surrogatepass")) for t in row.texts)]
        if asked:
            ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(asked)], "query int, item_id bigint")
            found = _answer(docs, asked, many).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
            result = result.union(found if parts == 1 else cut_lineage(found))
    return result


def benchmark_search(spark: SparkSession, path: str) -> DataFrame:
    """The documents most like each benchmark item by their words."""
    return search(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))
