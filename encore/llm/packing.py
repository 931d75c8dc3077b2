"""Packing documents into as few training sequences as possible.

A document is its token ids and one end token.  Only documents longer than a sequence are cut, into pieces of a whole
sequence each but for the last.  Sequences are filled without gaps from their beginning.

1. One run over the documents tokenises them, cuts the long ones and writes the pieces.
2. What fits together depends on lengths alone, and there are no more different lengths than tokens in a sequence.  So
   pieces are counted by length, and this small table is packed, whatever the number of documents.
3. Every piece takes the next free place among those planned for its length.

The table is packed by bin completion.  The largest piece left opens a sequence, and its fillings are enumerated: sets of
other pieces that fit beside it, but for dominated ones, where a larger piece could take the place of a smaller one.  A
filling is used as often as the counts allow.  The best-fit solution of what is left gives an incumbent at every step.
Branches whose waste leaves no hope of fewer sequences are cut, and the search ends as soon as the incumbent meets
the lower bound, or after ``STEPS`` fillings.

A null or empty text is its end token alone.  Rows that share an id are documents of their own, and an empty
table gives no pieces.  A very long text is tokenised word by word like any other; only its ids are held as a whole.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.tables import read_table
from encore.operators.joins import lookup_join
from encore.sources.checkpoints import cut_lineage, new_folder

#: Tokens in a sequence, and the id that ends a document.
ROOM, END = 4096, 1
#: Fillings that are tried to improve on the best-fit solution.
STEPS = 200
#: Fillings of one sequence that are compared before the best are tried, and contents that are looked at for them.
CHOICE, LOOKED_AT = 64, 5_000
#: Words whose ids a task remembers, words that it tokenises at once, and characters of text that it cuts into words at once.
REMEMBERED, AT_ONCE, CHARS = 250_000, 1_000, 1_000_000
#: Words that the tokenizer gets as one text.
TOGETHER = 100

_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())])
_PIECE_DDL = "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, nth bigint"

#: Contents of a sequence as (length, copies), and how many sequences have them.
Plan = list[tuple[list[tuple[int, int]], int]]


def best_fit(counts: dict[int, int], room: int = ROOM) -> Plan:
    """Longest first, every piece goes where it leaves the least space; alike sequences are filled together."""
    open_: dict[int, Plan] = defaultdict(list)
    spaces: list[int] = []
    full: Plan = []

    def put(space: int, content: list[tuple[int, int]], times: int) -> None:
        if times and not space:
            full.append((content, times))
        elif times:
            if not open_[space]:
                spaces.insert(bisect_left(spaces, space), space)
            open_[space].append((content, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                content, times = open_[space].pop()
                if not open_[space]:
                    del spaces[at]
            else:
                space, content, times = room, [], -(-left // (room // length))
            each = space // length
            filled = min(times, left // each)
            left -= filled * each
            put(space - each * length, [*content, (length, each)], filled)
            if filled < times:
                put(space - left * length, [*content, (length, left)] if left else content, 1)
                put(space, content, times - filled - 1)
                left = 0
    return full + [plan for space in spaces for plan in open_[space]]


def fewest(counts: dict[int, int], room: int = ROOM) -> int:
    """No packing has fewer sequences.

    Pieces of more than half a sequence never share one.  For every limit, the space that they leave to pieces of at least the
    limit's length is compared with what these need.
    """
    number = np.zeros(room + 1, np.int64)
    number[list(counts)] = list(counts.values())
    tokens = np.cumsum(number * np.arange(room + 1))
    limit, half = np.arange(room // 2 + 1), room // 2
    above = number[half + 1:].sum()
    beside = number[half + 1:].cumsum()[room - half - 1 - limit] if room > half else 0
    space = beside * room - (tokens[room - limit] - tokens[half])
    small = tokens[half] - np.where(limit > 0, tokens[limit - 1], 0)
    return int(above + np.maximum(0, -(-(small - space) // room)).max())


def fillings(counts: dict[int, int], room: int, waste: int) -> Iterator[tuple[int, list[tuple[int, int]]] | None]:
    """Undominated contents (and the space they leave, at most ``waste``) for a space of ``room``; None for every other one."""
    lengths = sorted(length for length, count in counts.items() if count)
    upto = np.cumsum([0, *(length * counts[length] for length in lengths)]).tolist()

    def dominated(chosen: dict[int, int], left: int) -> bool:
        for length in (0, *chosen):
            at = bisect_right(lengths, length)
            while at < len(lengths) and lengths[at] <= length + left:
                if chosen.get(lengths[at], 0) < counts[lengths[at]]:
                    return True
                at += 1
        return False

    def extend(chosen: dict[int, int], left: int, below: int) -> Iterator[tuple[int, list[tuple[int, int]]] | None]:
        yield (left, list(chosen.items())) if left <= waste and not dominated(chosen, left) else None
        for at in range(min(below, bisect_right(lengths, left)) - 1, -1, -1):
            if left - upto[at + 1] > waste:
                return
            length = lengths[at]
            for copies in range(min(counts[length], left // length), 0, -1):
                yield from extend({**chosen, length: copies}, left - copies * length, at)

    return extend({}, room, len(lengths))


def pack(counts: dict[int, int], room: int = ROOM, steps: int = STEPS) -> Plan:
    """Contents for all pieces, given as {length: count}, in as few sequences as the search finds."""
    def size(plan: Plan) -> int:
        return sum(times for _, times in plan)

    best, least = best_fit(counts, room), fewest(counts, room)
    branches = [(counts, [])]
    while branches and steps and size(best) > least:
        left, done = branches.pop()
        waste = (size(best) - 1 - size(done)) * room - sum(length * count for length, count in left.items())
        if not left or waste < 0 or size(done) + fewest(left, room) >= size(best):
            continue
        largest = max(left)
        rest = {**left, largest: left[largest] - 1}
        looked_at = islice(fillings(rest, room - largest, waste), LOOKED_AT)
        choice = sorted(islice(filter(None, looked_at), CHOICE), key=lambda filling: filling[0])
        for _, filling in reversed(choice[:steps]):
            content = defaultdict(int, filling)
            content[largest] += 1
            times = min(left[length] // copies for length, copies in content.items())
            after = {length: count - times * content.get(length, 0) for length, count in left.items()}
            after = {length: count for length, count in after.items() if count}
            plan = [*done, (list(content.items()), times)]
            branches.append((after, plan))
            steps -= 1
            whole = plan + best_fit(after, room)
            if size(whole) < size(best):
                best = whole
    return best


class WordTokenizer:
    """Token ids of texts from a file of the ``tokenizers`` library whose tokens never cross white space.

    Each different word is tokenised once and then remembered.  Texts with ``<|``, which may hold the strings of
    special tokens, are tokenised whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        suffix, vocabulary = json.loads(definition)["model"].get("end_of_word_suffix"), self.tokenizer.get_vocab()
        # Which ids end a word, where the tokenizer marks them.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[id_ for token, id_ in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for low in range(0, len(texts), AT_ONCE):
            for encoding in self.tokenizer.encode_batch_fast(texts[low:low + AT_ONCE], add_special_tokens=False):
                yield np.array(encoding.ids, "<u4").tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids.

        The tokenizer takes long to begin a text, so words of letters alone are given to it many at a time.  Such a word nearly
        always ends with its only end-of-word token; where the number of these shows otherwise, words are tokenised apart.
        """
        apart = [word for word in words if not word.isalpha()]
        letters = [word for word in words if word.isalpha()]
        groups = [letters[low:low + TOGETHER] for low in range(0, len(letters), TOGETHER)]
        for group, ids in zip(groups, self._encode([" ".join(group) for group in groups]), strict=True):
            ends = 4 * np.flatnonzero(self.last[np.frombuffer(ids, "<u4")]) + 4
            if len(ends) == len(group):
                ends = ends.tolist()
                yield from zip(group, (ids[start:end] for start, end in zip([0, *ends[:-1]], ends, strict=True)), strict=True)
            else:
                apart += group
        yield from zip(apart, self._encode(apart), strict=True)

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, four bytes each, lowest byte first."""
        plain = pa.array(["" if "<|" in text else text for text in texts], pa.large_string())
        # Punctuation after a letter is a token of its own, so words are alike with and without it.  Not so after an İ: in
        # lower case it ends with a combining dot.
        apart = pc.replace_substring_regex(pc.ascii_lower(plain), r"([a-z0-9À-ÖØ-öø-įı-ɏ])([!-&(-/:;=?@\[-`{}~]+)(\s|$)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(apart)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [word for word in distinct if word not in self.known]
        self.known.update(self._encode_words(new))
        encoded = [self.known[word] for word in distinct]
        codes, ends = coded.indices.to_numpy(), np.cumsum(words.value_lengths().to_numpy())
        start = 0
        for text, end in zip(texts, ends.tolist(), strict=True):
            yield next(self._encode([text])) if "<|" in text else b"".join([encoded[c] for c in codes[start:end].tolist()])
            start = end


def _groups(batch: pa.RecordBatch, most: int) -> Iterator[list[tuple[int | None, str]]]:
    """Ids and texts of about ``most`` characters at a time."""
    group, size = [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
        group.append((doc_id, text.as_py() or ""))
        size += len(group[-1][1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def _pieces(definition: str, room: int, end: int):
    """Pieces of the documents; ``part`` is the task and ``nth`` the place among its pieces of one length."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and every thread takes memory
        tokenizer, part = WordTokenizer(definition), TaskContext.get().partitionId()
        seen, last = [0] * (room + 1), np.array([end], "<u4").tobytes()
        for batch in batches:
            for group in _groups(batch, CHARS):
                rows = []
                for (doc_id, _), ids in zip(group, tokenizer.ids([text for _, text in group]), strict=True):
                    ids += last
                    for piece, low in enumerate(range(0, len(ids), 4 * room)):
                        cut = ids[low:low + 4 * room]
                        length = len(cut) // 4
                        rows.append((doc_id, piece, low // 4, length, cut, part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECE, strict=True)], schema=_PIECE)

    return run


def _places(plan: Plan):
    """A function of length and number that returns the sequence and the place in it of that piece."""
    taken, slots, sequence = defaultdict(int), [(0, 0, 1, 0, 0)], 0
    for content, times in plan:
        offset = 0
        for length, copies in content:
            slots.append((length, taken[length], copies, sequence, offset))
            taken[length] += copies * times
            offset += length * copies
        sequence += times
    length, first, copies, sequences, offsets = np.array(sorted(slots), np.int64).T
    starts = (length << 48) + first

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (lengths.to_numpy() << 48) + numbers.to_numpy(), "right") - 1
        nth = numbers.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequences[at] + nth // copies[at], "offset": offsets[at] + nth % copies[at] * length[at]})

    return place


def pack_documents(docs: DataFrame, tokenizer: str | None = None, room: int = ROOM, end: int = END) -> DataFrame:
    """The pieces of all documents (``doc_id``, ``text``) and where they go.

    ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length``, ``ids`` (four bytes each, lowest first),
    ``sequence_id`` and ``offset``.  ``tokenizer`` is a file, by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    folder = new_folder(spark, "pieces")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    texts.mapInArrow(_pieces(definition, room, end), _PIECE_DDL).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(_PIECE_DDL).parquet(folder)

    numbers = cut_lineage(pieces.groupBy("part", "length").agg(F.count("*").alias("many")))
    counts = {row.length: row.many for row in numbers.groupBy("length").agg(F.sum("many").alias("many")).collect()}  # ``room`` rows at most
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbers = numbers.select("part", "length", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    placed = lookup_join(pieces, numbers, ["part", "length"]).withColumn("place", _places(pack(counts, room))("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and the ``ids`` of each whole sequence."""
    pieces = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    return pieces.select("sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))


def packing_report(spark: SparkSession, path: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, path, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
