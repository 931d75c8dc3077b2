"""Finding benchmark passages in documents by their rarest shingles, each with an exact check.

Shingles have five words, and weigh less the more items have them.  A text contains an item if some stretch of
it, as long as the item, has shingles with ``SIMILARITY`` of the item's weight.

What such a stretch lacks weighs at most the rest.  So of any shingles that together weigh more than the rest, it has
at least one, wherever it was edited or cut.  The rarest shingles of each item that weigh so much are its
marks.  Documents are searched for marks at every word, and the surroundings of each mark are checked in full.

An item with fewer than five words is one shingle as a whole, so a text contains it if it has these words in a row.
Items without words are never found; null texts contain nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.hashing import U, batches, keys, mix, word_hashes
from encore.llm.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: Characters of benchmark text that are sent to the executors at once; larger benchmarks take more passes.
PASS_CHARS = 30_000_000


def _shingled(words: np.ndarray, width: int = WORDS) -> np.ndarray:
    """The hash of the shingle of ``width`` words that begins at each word."""
    factor = keys(width, 13)
    count = max(0, len(words) - width + 1)
    return mix(sum((words[k:k + count] * factor[k] for k in range(width)), np.zeros(count, U)))


class BenchmarkIndex:
    """Weighted shingles of benchmark items, and the items that each mark belongs to."""

    def __init__(self, items: Iterable[tuple[int, str]]):
        self.ids, self.spans, self.shingles = [], [], []
        # Of items with fewer words than a shingle: the ids behind each hash, by number of words.
        self.short: defaultdict[int, defaultdict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = word_hashes([text.encode("utf-8", "surrogatepass")])[0]
            shingles = _shingled(words)
            if 0 < len(words) < WORDS:
                self.short[len(words)][int(_shingled(words, len(words))[0])].add(item)
            elif len(shingles):
                self.ids.append(item)
                self.spans.append(len(shingles))
                self.shingles.append(np.unique(shingles))
        known, items_with = np.unique(np.concatenate([np.zeros(0, U), *self.shingles]), return_counts=True)
        self.weights = [np.log(1 + len(self.ids) / items_with[np.searchsorted(known, s)]) for s in self.shingles]
        # A little less, as sums of fractions are not exact.
        self.least = [SIMILARITY * w.sum() * (1 - 1e-9) for w in self.weights]
        marks = []
        for shingles, weights, least in zip(self.shingles, self.weights, self.least, strict=True):
            rarest = np.argsort(-weights, kind="stable")
            enough = np.searchsorted(np.cumsum(weights[rarest]), weights.sum() - least, "right") + 1
            marks.append(shingles[rarest[:enough]])
        owners = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
        values = np.concatenate([np.zeros(0, U), *marks])
        order = np.argsort(values, kind="stable")
        self.marks, self.owners = values[order], owners[order]
        # Most words of a document begin no mark; a table of the marks' first bits tells that fast.
        bits = max(16, (16 * len(values)).bit_length())
        self.shift = U(64 - bits)
        self.maybe = np.zeros(1 << bits, bool)
        self.maybe[(values >> self.shift).astype(np.int64)] = True

    def _marked(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and place of every mark, by item and then by place."""
        at = np.flatnonzero(self.maybe[(shingles >> self.shift).astype(np.int64)])
        first, last = (np.searchsorted(self.marks, shingles[at], side) for side in ("left", "right"))
        times = last - first
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        item, at = self.owners[np.repeat(first, times) + nth], np.repeat(at, times)
        order = np.argsort(item, kind="stable")
        return item[order], at[order]

    def _contains(self, shingles: np.ndarray, item: int) -> bool:
        """Whether any stretch of the item's length has enough of its weight."""
        own, weights, span, least = self.shingles[item], self.weights[item], self.spans[item], self.least[item]
        which = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
        hits = np.flatnonzero(own[which] == shingles)
        which = which[hits]
        if weights[np.unique(which)].sum() < least:
            return False
        inside, total, oldest = Counter(), 0.0, 0
        hits, which, weight = hits.tolist(), which.tolist(), weights[which].tolist()
        for i, at in enumerate(hits):
            while hits[oldest] <= at - span:
                inside[which[oldest]] -= 1
                total -= 0 if inside[which[oldest]] else weight[oldest]
                oldest += 1
            total += 0 if inside[which[i]] else weight[i]
            inside[which[i]] += 1
            if total >= least:
                return True
        return False

    def _short_items(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, set[int]]]:
        """Text number and ids for every different short item in a text."""
        for width, ids in self.short.items():
            runs = _shingled(words, width)
            at = np.flatnonzero(np.isin(runs, np.array(list(ids), U)))
            text = np.searchsorted(offsets, at, "right") - 1
            whole = at + width <= offsets[text + 1]
            for t, run in set(zip(text[whole].tolist(), runs[at[whole]].tolist(), strict=True)):
                yield t, ids[run]

    def found(self, words: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """The ids of all items in each text; ``offsets`` says where the texts' words begin."""
        items: list[set[int]] = [set() for _ in offsets[1:]]
        for t, ids in self._short_items(words, offsets):
            items[t] |= ids
        shingles = _shingled(words)
        item, at = self._marked(shingles)
        text = np.searchsorted(offsets, at, "right") - 1
        whole = at + WORDS <= offsets[text + 1]
        item, at, text = item[whole], at[whole], text[whole]
        if not len(item):
            return [sorted(found) for found in items]
        # Marks that one stretch can hold are checked together.
        apart = (np.diff(item) != 0) | (np.diff(text) != 0) | (np.diff(at) >= np.array(self.spans)[item[1:]])
        first = np.concatenate([[0], np.flatnonzero(apart) + 1])
        last = np.concatenate([first[1:], [len(item)]]) - 1
        for i, t, begin, end in zip(item[first].tolist(), text[first].tolist(), at[first].tolist(), at[last].tolist(), strict=True):
            if self.ids[i] not in items[t]:
                low, high = max(begin - self.spans[i] + 1, offsets[t]), min(end + self.spans[i], offsets[t + 1] - WORDS + 1)
                if self._contains(shingles[low:high], i):
                    items[t].add(self.ids[i])
        return [sorted(found) for found in items]


def _passes(benchmark: DataFrame, most: int) -> Iterator[BenchmarkIndex]:
    """Indexes over all items, each of about ``most`` characters or less."""
    known = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    total = known.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).head()[0]
    parts = 1 + total // most
    for part in range(parts):
        yield BenchmarkIndex(known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect())


def items_in(index: BenchmarkIndex):
    """A function of a text column that returns the ids of the benchmark items in it."""
    @F.pandas_udf("array<bigint>")
    def items(texts: pd.Series) -> pd.Series:
        found = []
        for group in batches(texts, 100_000):
            found += index.found(*word_hashes(group))
        return pd.Series(found)

    return items


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, column: str = "benchmark_items",
                         pass_chars: int = PASS_CHARS) -> DataFrame:
    """``docs`` with the sorted ids of the items each text contains."""
    found = [items_in(index)("text") for index in _passes(benchmark, pass_chars)]
    return docs.withColumn(column, F.array_sort(F.array_distinct(F.concat(*found))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    found = [items_in(index)("text") for index in _passes(benchmark, PASS_CHARS)]
    return docs.where(F.size(F.concat(*found)) == 0)


def contamination_report(spark: SparkSession, path: str) -> DataFrame:
    """The benchmark items in every document, and whether there is any."""
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    found = with_benchmark_items(docs, read_table(spark, path, "benchmark")).drop("text")
    return found.select("doc_id", (F.size("benchmark_items") > 0).alias("contaminated"), "benchmark_items")
