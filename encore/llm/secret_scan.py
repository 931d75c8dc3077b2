"""Finding and blanking credentials in texts, with built-in column functions only.

Three patterns catch well-known forms: a value assigned to a name such as ``password`` or
``api_key``, an access key id, and a long hexadecimal string.  Secrets without such a form are
random strings, so every remaining candidate token is searched with a sliding window: the
Shannon entropy of the window is kept up to date from the counts of the character that enters
and the one that leaves.  Each class of characters has its own limit, which 99% of random strings
of 20 such characters reach.  Long words can reach that of letters in one case, so there the limit is that of words,
unless vowels are rarer than in any language's words: of random letters in one case, about a quarter of those with 20
and one in 14 of those with 32 still pass for a word.

Tokens on an allow-list (words and numbers joined by signs or capitals, UUIDs, documented sample keys) are
never reported by the entropy search; the three patterns are not subject to it.

A null text counts as empty and has no secrets.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import bound, read_table, scanned

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
#: Kind, pattern and the least length of the part that makes it a secret: group 2 of an
#: assignment, else the whole match.
KINDS = (("assign", ASSIGNMENT, 2, 6), ("access", r"AKIA[A-Z0-9]{16,}", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24))

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Least entropy of random strings, by the first pattern that fits; words reach up to ``WORD_BITS``.
HEX_BITS, WORD_BITS = 3.0, 3.7
ONE_CASE = "^([A-Z]?[a-z]+|[A-Z]+)$"
LIMITS = (("^[0-9a-fA-F]+$", HEX_BITS), (ONE_CASE, 3.0), ("^([a-z0-9+/_=-]+|[A-Z0-9+/_=-]+)$", 3.35), ("", 3.6))
#: Share of vowels that words have at least.
VOWELS = 0.24
#: Words of less than 20 letters, also several joined by capitals, with a number or without, and numbers.
ORDINARY = (r"(?<![A-Za-z0-9])(([A-Z]?[a-z]{1,18}([A-Z][a-z]{1,18}){0,20}|[A-Z]{1,19})[0-9]*|[0-9]+)(?![A-Za-z0-9])"
            r"|[+/_=-]+")
ALLOWED = r"EXAMPLE|^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$"

SPAN = "struct<start:int,rank:int,kind:string,end:int>"
#: Characters of a text that are looked through for the next piece when it is taken apart.
CHUNK = 4096


def _span(start: Column, rank: int, kind: str, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                    end.cast("int").alias("end"))


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _located(text: Column, pattern: str, keep, rank: int, kind: str) -> Column:
    """Spans of the leftmost non-overlapping matches for whose text ``keep`` holds.

    A match starts after all the text between matches and all the matches before it.
    """
    def walk(parts: Column) -> Column:
        def step(at: Column, part: Column) -> tuple[Column, Column]:
            begin = at + F.length(part["gaps"])
            end = begin + F.length(part["found"])
            return end, F.when(keep(part["found"]), F.array(_span(begin, rank, kind, end))).otherwise(_no_spans())

        # After the last match there is a gap only.
        pairs = F.slice(F.arrays_zip(parts["gaps"], parts["found"]), F.lit(1), F.size(parts["found"]))
        return scanned(pairs, F.lit(0), step, SPAN)

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                     F.split(text, pattern, -1).alias("gaps"))
    return F.when(text.rlike(pattern), bound(parts, walk)).otherwise(_no_spans())


def known_secrets(text: Column) -> Column:
    """Spans of the three known forms, by start and then by kind."""
    def long_enough(pattern: str, group: int, least: int):
        return lambda match: F.length(F.regexp_extract(match, pattern, group)) >= least

    kinds = [_located(text, pattern, long_enough(pattern, group, least), rank, kind)
             for rank, (kind, pattern, group, least) in enumerate(KINDS)]
    return F.array_sort(F.concat(*kinds))


def peak_entropy(token: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of ``token``.

    With counts c of the characters in the window, entropy is log2(window) - sum(c log2 c) / window,
    so moving the window by one changes two terms of the sum.
    """
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def slide(chars: Column) -> Column:
        def count(inside: Column, char: Column) -> Column:
            return F.size(F.filter(inside, lambda x: x == char))

        def step(state: Column, i: Column) -> Column:
            """i: position of the entering character, from 1."""
            first = F.greatest(F.lit(1), i - window)
            inside = F.slice(chars, first, i - first)
            entering = count(inside, F.get(chars, i - 1))
            total = state["total"] + F.get(term, entering + 1) - F.get(term, entering)
            old = F.get(chars, i - 1 - window)
            leaving = count(inside, old) + F.when(old == F.get(chars, i - 1), 1).otherwise(0)
            total = F.when(i > window, total + F.get(term, leaving - 1) - F.get(term, leaving)).otherwise(total)
            return bound(total, lambda t: F.struct(
                t.alias("total"), F.when(i >= window, F.least(state["least"], t)).otherwise(state["least"]).alias("least")))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(window * math.log2(window)).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, step,
                           lambda state: F.lit(math.log2(window)) - state["least"] / window)

    return bound(F.split(token, ""), slide)


def random_strings(text: Column) -> Column:
    """Spans of tokens that look random and are not on the allow-list."""
    def suspicious(token: Column) -> Column:
        def random(part: Column) -> Column:
            vowels = F.length(F.regexp_replace(part, "(?i)[^aeiouy]", ""))
            limit = F.when(part.rlike(ONE_CASE) & ~part.rlike(LIMITS[0][0]) & (vowels >= VOWELS * F.length(part)), WORD_BITS)
            for pattern, bits in LIMITS:
                limit = limit.when(part.rlike(pattern), bits)
            return peak_entropy(part) >= limit

        def judged(rest: Column) -> Column:
            """Long runs of letters are judged without the words beside them, all else as a whole."""
            return F.when(rest == "", False).otherwise(bound(F.when(rest.rlike("^[A-Za-z]+$"), rest).otherwise(token), random))

        return F.when(token.rlike(ALLOWED), False).otherwise(bound(F.regexp_replace(token, ORDINARY, ""), judged))

    return _located(text, CANDIDATE, suspicious, len(KINDS), "entropy")


def all_secrets(text: Column) -> Column:
    """Spans of known forms, and of random strings that no known form overlaps."""
    text = F.coalesce(text, F.lit(""))

    def known(span: Column) -> Column:
        return span["rank"] < len(KINDS)

    def after_known(end: Column, span: Column) -> tuple[Column, Column]:
        """Drop random strings that begin before the ``end`` of the known forms so far."""
        return (F.when(known(span), F.greatest(end, span["end"])).otherwise(end),
                F.when(known(span) | (span["start"] >= end), F.array(span)).otherwise(_no_spans()))

    def before_known(start: Column, span: Column) -> tuple[Column, Column]:
        """Going backwards, drop random strings that end after the ``start`` of the next known form."""
        return (F.when(known(span), span["start"]).otherwise(start),
                F.when(known(span) | (span["end"] <= start), F.array(span)).otherwise(_no_spans()))

    def apart(spans: Column) -> Column:
        rest = F.reverse(scanned(spans, F.lit(0), after_known, SPAN))
        return F.reverse(scanned(rest, F.lit(2 ** 31 - 1), before_known, SPAN))

    return bound(F.array_sort(F.concat(known_secrets(text), random_strings(text))), apart)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of (start, rank, kind, end)."""
    return docs.select("doc_id", all_secrets(F.col("text")).alias("secrets"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all documents and columns stay.

    Overlapping secrets become one mark.  ``n_chars``, where present, follows the new text.
    """
    text = F.col("text")

    def without(spans: Column, chunks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            """The text from ``start`` to ``end``; a place in a string is found by counting from its beginning."""
            first, last = (F.call_function("div", at, F.lit(CHUNK)).cast("int") for at in (start, end))
            return F.substring(F.array_join(F.slice(chunks, first + 1, last - first + 1), ""), start - first * CHUNK + 1, end - start)

        def step(at: Column, s: Column) -> tuple[Column, Column]:
            pieces = F.when(s["start"] < at, F.array().cast("array<string>")).otherwise(F.array(between(at, s["start"]), F.lit(mark)))
            return F.greatest(at, s["end"]), pieces

        # An empty secret at the end brings the rest of the text, and a mark too many.
        end = F.length(text)
        rest = F.array(F.struct(end.alias("start"), F.lit(0).alias("rank"), F.lit("").alias("kind"), end.alias("end")))
        return bound(scanned(F.concat(spans, rest), F.lit(0), step, "string"),
                     lambda pieces: F.array_join(F.slice(pieces, F.lit(1), F.size(pieces) - 1), ""))

    def rebuilt(spans: Column) -> Column:
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
        return F.when(F.size(spans) == 0, text).otherwise(bound(chunks, lambda c: without(spans, c)))

    clean = docs.withColumn("text", bound(all_secrets(text), rebuilt))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))
    return clean


def secret_report(spark: SparkSession, path: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places and all spans."""
    found = scan_secrets(read_table(spark, path, "documents"))
    known = F.filter("secrets", lambda s: s["rank"] < len(KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
