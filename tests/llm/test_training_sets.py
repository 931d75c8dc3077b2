"""Hard negatives, full-text search and sequence packing against brute-force versions on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.hard_negatives import hard_negatives
from encore.llm.lexical_search import search
from encore.llm.packing import WordTokenizer, best_fit, fewest, pack, pack_documents, sequences

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


# Hard negatives

VECTORS = "id bigint, label bigint, vector array<double>, score string, a int"


def expected_negatives(rows, anchors, positives=5, negatives=3):
    found = set()
    for own, label, vector in rows:
        if own not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, group) for i, group, other in rows)
        for best, positive in [(-s, i) for s, i, group in scored if group == label and i != own][:positives]:
            fit = [(-s, i) for s, i, group in scored if group != label and 50 * best <= -100 * s <= 95 * best][:negatives]
            found |= {(own, positive, rank, i, float(best), float(s)) for rank, (s, i) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("block_values", [1 << 20, 40])
def test_hard_negatives_equal_brute_force(spark, block_values):
    """Few different numbers, so that scores tie, are zero and are negative; small blocks split anchors and rows."""
    made = random.Random(5)
    rows = [(i, made.randrange(3), [float(made.randint(-3, 5)) for _ in range(4)]) for i in range(120)]
    rows += [(200 + i, 1, rows[7][2]) for i in range(40)]
    odd = [(None, 1, [1.0]), (900, None, [1.0]), (901, 1, None), (902, 1, [1.0, None]), (903, 1, [float("nan"), 1.0]), (904, 2, [float("inf")])]
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, *rows[:9], *odd]], VECTORS)
    found = hard_negatives(table, F.col("id") % 7 == 0, block_values=block_values).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_negatives(rows, {i for i, *_ in rows if i % 7 == 0})


def test_hard_negatives_of_odd_tables(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.col("id") == 0).count() == 0
    # An anchor alone, vectors of different lengths, and an empty one.
    rows = [(0, 1, [2.0, 5.0], None, None), (1, 1, [2.0], None, None), (2, 2, [1.0, 0.0, 9.0], None, None), (3, 3, [], None, None)]
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.lit(True)).collect()
    assert set(map(tuple, found)) == {(0, 1, 1, 2, 4.0, 2.0), (1, 0, 1, 2, 4.0, 2.0)}


# Full-text search

DOCS = "doc_id bigint, text string, query int, score string"


def expected_results(docs, queries, many):
    counts = [(i, Counter(WORDS.findall((text or "").translate(LOWER)))) for i, text in docs]
    total, words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    found = []
    for item, texts in queries.items():
        scores = []
        for i, count in counts:
            least = 50 + 50 * count.total() * total // max(1, words)
            score = 0
            for word in {w for text in texts for w in WORDS.findall((text or "").translate(LOWER))}:
                having = sum(1 for _, c in counts if word in c)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * having + 1)))
                score += weight * (10**9 * count[word] // (1000 * count[word] + 20 * least))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:many], 1)]
    return found


@pytest.mark.parametrize("pass_chars", [400_000, 30])
def test_search_equals_brute_force(spark, pass_chars):
    """Frequent and rare words, copies that tie, odd texts and queries in one or several passes."""
    made = random.Random(2)
    words = ["the", "of", "Ärger", "naïve", "x1", "7", "jazz", "blues", "Rock", "song"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(made.choices(words, [60 / (k + 1) for k in range(len(words))], k=made.randint(1, 60)))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "?! -"), (None, docs[3][1]), (2003, "jazz," * 5000)]
    queries = [(1, "the ROCK of w9"), (2, docs[3][1]), (3, None), (4, "..."), (5, "unknown"), (None, "jazz jazz blues"), (1, "w3"), (1, "w3")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(3)
    found = search(table, spark.createDataFrame([(*q, 1) for q in queries], "item_id bigint, text string, rank int"), 20, pass_chars)
    texts = defaultdict(list)
    for item, text in queries:
        texts[item].append(text)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected_results(docs, texts, 20), key=repr)


def test_search_of_empty_tables(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "jazz", 1, "")], DOCS)
    asked = spark.createDataFrame([(1, "jazz")], "item_id bigint, text string")
    assert search(none, asked).count() == 0
    assert search(one, asked.limit(0)).count() == 0
    assert search(one, asked).count() == 1


# Packing

def fewest_by_trying(pieces: list[int], room: int) -> int:
    """The least number of sequences, by trying all ways."""
    best = len(pieces)

    def place(at: int, filled: list[int]) -> None:
        nonlocal best
        if len(filled) >= best:
            return
        if at == len(pieces):
            best = len(filled)
            return
        for k in range(len(filled)):
            if filled[k] + pieces[at] <= room:
                place(at + 1, [*filled[:k], filled[k] + pieces[at], *filled[k + 1:]])
        place(at + 1, [*filled, pieces[at]])

    place(0, [])
    return best


def test_plans_are_whole_and_as_short_as_possible():
    made, missed = random.Random(3), 0
    for _ in range(150):
        room = made.choice([10, 31, 100])
        pieces = [made.randint(1, room) if made.random() < 0.5 else made.randint(room // 5, room // 2) for _ in range(made.randint(1, 9))]
        counts = dict(Counter(pieces))
        plan, least = pack(counts, room), fewest_by_trying(sorted(pieces, reverse=True), room)
        used = Counter()
        for content, times in plan:
            assert sum(length * copies for length, copies in content) <= room and times > 0
            for length, copies in content:
                used[length] += copies * times
        assert used == counts
        assert fewest(counts, room) <= least == sum(times for _, times in plan)
        missed += sum(times for _, times in best_fit(counts, room)) > least
    assert missed  # the search does better than best fit alone


def test_words_are_tokenised_as_whole_texts():
    """Made up: odd spaces, contractions, accents in two forms, and strings of special tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = ["", " \t\n", "It's 9:30, isn't it?! Don't...", "ÉCOLE école ΟΔΟΣ, İstanbul", "a b c\u0085d", "a <|endoftext|> b <|ENDOFTEXT|>",
             "x.,y. z1.5, (end).", "'s 'LL we'll. 'tis", "́. a\x0bb\x1cc", "日本語。テスト、 ok."]
    tokenizer, plain = WordTokenizer(definition), Tokenizer.from_str(definition)
    for _ in range(2):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.ids(texts)]
        assert got == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_many_words_are_one_text_for_the_tokenizer(monkeypatch):
    """Made up: random words, among them some that the tokenizer cuts at a mark which it does not take for a letter."""
    monkeypatch.setattr("encore.llm.packing.TOGETHER", 10)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    made = random.Random(3)
    words = ["".join(made.choices("abcdeéñßж", k=9)) for _ in range(500)]
    texts = [" ".join(words), " ".join(word + made.choice([".", "%%%", "),", "_", "'s", "!<"]) for word in words), "\u0958 İİ İ. İst\u0958 é. e\u0301. x\u0307, 語)"]
    tokenizer, plain, given = WordTokenizer(definition), Tokenizer.from_str(definition), []

    class Counting:
        def encode_batch_fast(self, some, **options):
            given.extend(some)
            return plain.encode_batch_fast(some, **options)

    tokenizer.tokenizer = Counting()
    assert [*tokenizer.ids(texts[:1])] == [np.array(plain.encode(texts[0], add_special_tokens=False).ids, "<u4").tobytes()]
    assert len(given) == 50
    got = [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.ids(texts)]
    assert got == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_documents_are_read_back_from_sequences(spark):
    made = random.Random(1)
    docs = [(i, " ".join(made.choices(["a", "bee", "song,", "record."], k=made.choice([3, 9, 30, 200])))) for i in range(80)]
    docs += [(80, None), (81, ""), (None, "a"), (82, "a"), (82, "a")]
    table = spark.createDataFrame([(*d, 5, "x") for d in docs], "doc_id bigint, text string, length int, part string").repartition(4)
    packed = pack_documents(table, room=64)
    rows = packed.collect()
    whole = {r.sequence_id: bytes(r.ids) for r in sequences(packed).collect()}
    assert all(len(ids) <= 64 * 4 for ids in whole.values()) and len(whole) == fewest(dict(Counter(r.length for r in rows)), 64)
    assert sum(r.length for r in rows) * 4 == sum(map(len, whole.values()))
    read = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.start)):
        assert whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids and r.start == 64 * r.piece
        read[r.doc_id] += r.ids
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = defaultdict(list)
    for i, text in docs:
        texts[i] += [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in read.items()} == dict(texts)
    assert pack_documents(table.limit(0)).count() == 0
