"""Language-model scores of documents: a unigram baseline and a causal self-attention model.

Words are runs of characters other than ASCII white space, with A-Z lower-cased; a text ends with one
more token.  The baseline counts every word of all training documents.  The attention model reads the
subwords of a public tokenizer, whose corpus counts follow from the word counts; its weights are trained on all
training documents, in tasks whose results are averaged after each of a few rounds.  A word's final
chance is the mean of what attention gives its subwords and of the baseline: the first knows the context, the
second the rare words of the whole corpus.

Word counts are looked up without a row for every word of every document: documents are dealt into blocks,
each block asks once for each of its distinct words, and gets the counts back together with its texts.

A null text counts as empty and consists of the end token.  Without training documents all counts are 0.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from encore.llm.attention import SINGLES, AttentionModel, Trainer, count_followers, new_model
from encore.llm.tables import id_remainder, read_table
from encore.sources.checkpoints import cut_lineage

#: Rounds in which the attention weights are trained, each on another part of all text, and the size of the first steps.
ROUNDS, RATE = 4, 0.01
#: Steps that a task makes in a round at least, and tokens that it should have for them.
LEAST_STEPS, TASK_TOKENS = 200, 2_000_000
#: Weights that travel in one row, and texts that are read at once.
CUT, AT_ONCE = 10_000, 256
#: Characters of text in a block, on average.
BLOCK_CHARS = 12_000_000
#: Stands for the end of a text among words, which are never empty.
END_WORD = b""


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text and the end token."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []
    words.append(END_WORD)
    return words


class Subwords:
    """Ids of a public tokenizer for words; the tokenizer file travels as bytes to where it is used."""

    def __init__(self, model: bytes):
        self.model = model
        self.reader = SentencePieceProcessor(model_proto=model)
        self.end, self.size = self.reader.eos_id(), self.reader.vocab_size()
        self.number = np.min_scalar_type(self.size)

    def __reduce__(self):
        return Subwords, (self.model,)

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has, one at least."""
        found = self.reader.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
        found = [[self.end] if not w else ids or [self.reader.unk_id()] for w, ids in zip(words, found, strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())), sizes

    def before(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The token before each one, for texts that lie one after another; a text begins after the end of another."""
        before = np.concatenate([[self.end], tokens])[:len(tokens)]
        before[np.cumsum(lengths) - lengths] = self.end
        return before


class SubwordReader:
    """Turns lists of words into subword sequences; each distinct word is split, and its count looked up, once."""

    def __init__(self, subwords: Subwords, times: Mapping[bytes, int] | None = None):
        self.subwords, self.counted = subwords, times or {}
        self.places: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.sizes, self.times = (np.zeros(0, np.int64) for _ in range(3))

    def _learn(self, words: list[bytes]) -> None:
        ids, sizes = self.subwords.of(words)
        times = np.fromiter((self.counted.get(w, 0) for w in words), np.int64, len(words))
        self.ids, self.sizes, self.times = (np.concatenate(both) for both in (
            (self.ids, ids), (self.sizes, sizes), (self.times, times)))

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
        """The previous token and the token, for all texts one after another, the length of each, and that and the count of each word."""
        words = np.fromiter(map(len, texts), np.int64, len(texts))
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(texts)), np.int64, int(words.sum()))
        if new := len(self.places) - len(self.sizes):
            self._learn(list(islice(reversed(self.places), new))[::-1])
        size = self.sizes[places]
        start = (np.cumsum(self.sizes) - self.sizes)[places] - (np.cumsum(size) - size)
        tokens = self.ids[np.repeat(start, size) + np.arange(size.sum())]
        lengths = np.add.reduceat(size, np.cumsum(words) - words) if len(texts) else words
        return self.subwords.before(tokens, lengths), tokens, lengths, size, self.times[places]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (bytes, lower-cased; empty for the end of a text) and ``times`` over all rows of ``text``."""
    def counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            total: Counter[bytes] = Counter()
            for text in frame["text"]:
                total.update(words_of(text))
            yield pd.DataFrame({"word": list(total), "times": list(total.values())})

    return texts.select("text").mapInPandas(counts, "word binary, times bigint").groupBy("word").agg(F.sum("times").alias("times"))


def count_subwords(words: DataFrame, subwords: Subwords) -> np.ndarray:
    """How often each subword occurs, from word counts: one number for each entry of the vocabulary."""
    def counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(subwords.size)
        for frame in frames:
            ids, sizes = subwords.of(frame["word"].tolist())
            total += np.bincount(ids, np.repeat(frame["times"], sizes), subwords.size)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "times": total[seen].astype(np.int64)})

    rows = words.mapInPandas(counts, "id int, times bigint").groupBy("id").agg(F.sum("times").alias("times")).toPandas()
    result = np.zeros(subwords.size)
    result[rows["id"].to_numpy(np.int64)] = rows["times"]
    return result


def spell_texts(docs: DataFrame, subwords: Subwords) -> DataFrame:
    """The subwords of all texts, some texts in a row: ``tokens`` and ``lengths``, as bytes of numbers."""
    def spelled(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            reader = SubwordReader(subwords)
            for i in range(0, len(frame), AT_ONCE):
                _, tokens, lengths, *_ = reader.read([words_of(t) for t in frame["text"].iloc[i:i + AT_ONCE]])
                yield pd.DataFrame({"tokens": [tokens.astype(subwords.number).tobytes()], "lengths": [lengths.tobytes()]})

    return docs.select("text").mapInPandas(spelled, "tokens binary, lengths binary")


def _spelled(frames: Iterable[pd.DataFrame], subwords: Subwords) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The previous token and the token, for some texts one after another, and the length of each text."""
    for frame in frames:
        for row in frame.itertuples():
            tokens, lengths = np.frombuffer(row.tokens, subwords.number).astype(np.int64), np.frombuffer(row.lengths, np.int64)
            yield subwords.before(tokens, lengths), tokens, lengths


def _count_followers(texts: DataFrame, subwords: Subwords, counts: np.ndarray) -> np.ndarray:
    def followers(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(counts), SINGLES), np.int64)
        for before, tokens, _ in _spelled(frames, subwords):
            total += count_followers(before, tokens, counts)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"pair": seen, "times": total.reshape(-1)[seen]})

    # One row at most for each entry of the vocabulary and each of the few most frequent ones.
    rows = texts.mapInPandas(followers, "pair int, times bigint").groupBy("pair").agg(F.sum("times").alias("times")).toPandas()
    result = np.zeros(len(counts) * SINGLES)
    result[rows["pair"].to_numpy(np.int64)] = rows["times"]
    return result.reshape(-1, SINGLES)


def _improve(texts: DataFrame, subwords: Subwords, model: AttentionModel, turn: int) -> None:
    """Every task trains the model on a part of its texts; the mean of what they find becomes the model's weights."""
    def trained(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer, again, shown = Trainer(model, RATE * (1 - turn / ROUNDS)), [], 0
        for part in _spelled(frames, subwords):
            if trainer.steps < LEAST_STEPS:
                again.append(part)
            trainer.show(*part, turn, ROUNDS)
            shown += len(part[1])
        while 0 < trainer.steps < LEAST_STEPS:  # few texts are shown several times
            for part in again:
                trainer.show(*part, turn, ROUNDS)
        if trainer.steps:
            found = np.concatenate([w.reshape(-1) for w in model.weights.values()])
            cuts = range(0, len(found), CUT)
            yield pd.DataFrame({"cut": range(len(cuts)), "shown": shown, "weights": [found[i:i + CUT].tobytes() for i in cuts]})

    def mean(found: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(w, np.float32) * float(n) for w, n in zip(found["weights"], found["shown"], strict=True))
        return pd.DataFrame({"cut": found["cut"].iloc[:1], "weights": [(total / found["shown"].sum()).astype(np.float32).tobytes()]})

    cuts = texts.mapInPandas(trained, "cut int, shown bigint, weights binary").groupBy("cut").applyInPandas(mean, "cut int, weights binary")
    if rows := sorted(cuts.collect()):
        found, start = np.frombuffer(b"".join(row.weights for row in rows), np.float32), 0
        for name, old in model.weights.items():
            model.weights[name] = found[start:start + old.size].reshape(old.shape).copy()
            start += old.size


def train_model(docs: DataFrame, words: DataFrame, subwords: Subwords) -> AttentionModel:
    """Attention weights from the texts of all ``docs``, class shares from the counts of all their ``words``.

    Each round shows the model another part of the texts.  Tasks train copies of it on their own texts at the same time.
    """
    counts = count_subwords(words, subwords)
    texts = cut_lineage(spell_texts(docs, subwords))
    model = new_model(_count_followers(texts, subwords, counts), counts)
    texts = texts.coalesce(1 + int(counts.sum()) // TASK_TOKENS)
    for turn in range(ROUNDS):
        _improve(texts, subwords, model, turn)
    return model


def score_texts(docs: DataFrame, learn_from: Column, subwords: Subwords) -> DataFrame:
    """Every document with its baseline and attention score, both log10 probabilities of the whole text.

    ``learn_from`` says which documents are for training.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that training documents have), ``train_tokens``, ``base_score`` and ``score``.
    """
    docs = docs.select("doc_id", "text")
    training = docs.where(learn_from)
    counted = cut_lineage(count_words(training))
    total, distinct = counted.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).head()
    model = train_model(training, counted, subwords)
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).head()[0]
    blocks = 1 + chars // BLOCK_CHARS

    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
                        F.col("doc_id").cast("string").alias("doc_id"), "text").repartition(blocks, "block")

    def asked(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, part in frame.groupby("block"):
                yield pd.DataFrame({"block": block, "word": list(set(chain.from_iterable(map(words_of, part["text"]))))})

    answers = dealt.mapInPandas(asked, "block int, word binary").join(counted, "word")

    def scored(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        reader, rows = SubwordReader(subwords, dict(zip(known["word"], known["times"].tolist(), strict=True))), []
        for i in range(0, len(texts), AT_ONCE):
            words = [words_of(t) for t in texts["text"].iloc[i:i + AT_ONCE]]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            first = np.cumsum(sizes) - sizes
            before, tokens, lengths, parts, seen = reader.read(words)
            chance = (seen + 1) / (total + distinct + 1)
            base = np.add.reduceat(np.log10(chance), first)
            spelled = np.add.reduceat(model.log_probabilities(before, tokens, lengths), np.cumsum(parts) - parts)
            scores = np.add.reduceat(np.log10((np.exp(spelled) + chance) / 2), first)
            rows.append(pd.DataFrame({"n_tokens": sizes, "n_known": np.add.reduceat((seen > 0).astype(np.int64), first),
                                      "base_score": base, "score": scores}))
        result = pd.concat(rows) if rows else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score"])
        return result.assign(doc_id=texts["doc_id"].to_numpy())

    result = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        scored, "doc_id string, n_tokens bigint, n_known bigint, base_score double, score double")
    return result.select(F.col("doc_id").cast("bigint").alias("doc_id"), "n_tokens", "n_known",
                         F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")


def read_subwords(path: str | None = None) -> Subwords:
    """The sentencepiece model in the file ``path``, by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Subwords(file.read())


def language_model_report(spark: SparkSession, path: str) -> DataFrame:
    """Scores of every document, learned from those that are not held out."""
    held_out = id_remainder(7) == 2
    found = score_texts(read_table(spark, path, "documents"), ~held_out, read_subwords())
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
