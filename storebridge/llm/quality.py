"""Quality filtering with thresholds that follow the data.

Each document gets a few counts and, from them, shares that rise or fall in
junk text.  Mergeable quantile sketches of those shares are built per language
and source; a document is dropped when one of its shares lies far outside the
middle half of its own group.  Only texts too short to judge, or made mostly
of repeated phrases, are dropped by a fixed rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storebridge.llm.tables import fixed, slices
from storebridge.llm.words import BLANKS, hashes, mixed, pieces, spans

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")

# The shares that are compared within a group as numerator, denominator and the
# least difference that counts as a difference at all, so that a group of near-equal documents
# does not make outliers of ordinary ones.
SHARES = {
    "symbol_share": (("n_symbols", "word_chars"), 0.02),
    "mark_share": (("n_marks", "word_chars"), 0.02),
    "upper_share": (("n_upper", "word_chars"), 0.05),
    "dup_line_share": (("n_dup_lines", "n_lines"), 0.20),
    "repeat_share": (("n_repeat_words", "n_words"), 0.10),
    "word_length": (("word_chars", "n_words"), 0.50),
}


def text_counts(data: bytes) -> tuple[int, ...]:
    """``COUNTS`` of one UTF-8 text.

    Words are runs of anything but blanks; a line repeats if it holds a word and
    equals an earlier line; a word repeats if it stands in a run of three words
    that the text has twice or more.
    """
    seen: set[bytes] = set()
    n_lines = n_dup = 0
    for line in data.split(b"\n"):
        if line and not line.isspace():
            n_lines += 1
            n_dup += line in seen
            seen.add(line)
    words, chars, symbols, upper, marks = [], 0, 0, 0, 0
    for piece in pieces(data, BLANKS):
        starts, ends = spans(piece, BLANKS)
        words.append(hashes(piece, starts, ends))
        tally = np.bincount(piece, minlength=256)
        chars += int(tally[:0x80][~BLANKS[:0x80]].sum() + tally[0xC0:].sum())
        symbols, upper, marks = (int(a + tally[b].sum())
                                 for a, b in ((symbols, SYMBOLS), (upper, UPPER), (marks, MARKS)))
    word = np.concatenate(words)
    repeated = 0
    if len(word) > 3:
        runs = mixed(mixed(word[:-2]) + word[1:-1] * np.uint64(3)) + word[2:]
        order = np.argsort(runs)
        same = np.diff(runs[order]) == 0
        twice = np.zeros(len(runs) + 4, bool)
        twice[order[:-1][same] + 2] = twice[order[1:][same] + 2] = True
        repeated = int(np.count_nonzero((twice[2:] | twice[1:-1] | twice[:-2])[:len(word)]))
    return len(word), chars, symbols, n_dup, repeated, n_lines, upper, marks


def count_texts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and ``COUNTS`` of every document; a null text has none of anything."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = [text_counts(t or b"") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in ("doc_id", "lang", "source")]
                + [pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "lang", "source", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))
    return rows.mapInArrow(run, "doc_id long, lang string, source string, "
                           + ", ".join(f"{c} long" for c in COUNTS))


BINS = 64  # bins up to a share's least difference; beyond it they widen in proportion
BLEND = 200  # documents at which a group's own quantile weighs as much as that of all around it


def quantiles(measured: DataFrame, by: list[str], points: tuple[float, ...] = (0.25, 0.75)) -> DataFrame:
    """Quantiles of every share per group, as ``name``, ``n`` and ``q0``, ``q1`` and so on.

    A group's sketch is its number of documents per bin.  Bins are fixed, so sketches merge
    by adding, in any order, and equal rows always give equal quantiles.
    """
    running = Window.partitionBy(*by, "name").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = measured.groupBy(*by, "name", "bin").agg(F.sum("n").alias("n")).withColumns(
        {"upto": F.sum("n").over(running), "size": F.sum("n").over(Window.partitionBy(*by, "name"))})
    steps = F.create_map(*[F.lit(x) for name, (_, step) in SHARES.items() for x in (name, step)])
    value = F.expm1(F.col("bin") / BINS) * steps[F.col("name")]
    return counted.groupBy(*by, "name").agg(F.max("size").alias("n"), *[
        F.min(F.when(F.col("upto") >= q * F.col("size"), value)).alias(f"q{k}") for k, q in enumerate(points)])


def thresholds(measured: DataFrame, reach: float = 3.0) -> DataFrame:
    """The accepted range of every share per language and source: the middle half
    of the group widened by ``reach`` times its spread to either side.

    A small group says little about itself.  Its quantiles are therefore blended with those of
    its language, and these with those of all documents, by weights that grow
    smoothly with the number of documents.
    """
    bins = F.array(*[F.struct(F.lit(name).alias("name"), F.floor(BINS * F.log1p(F.col(name) / step) + 0.5).alias("bin"))
                     for name, (_, step) in SHARES.items()])
    sketches = fixed(measured.where(~F.col("base_failed")).select("lang", "source", F.inline(bins)).groupBy(
        "lang", "source", "name", "bin").agg(F.count("*").alias("n")), "quality-sketches")
    groups = quantiles(sketches, ["lang", "source"])
    langs = quantiles(sketches, ["lang"]).select(F.col("lang").alias("of"), F.col("name").alias("of_name"), F.struct("n", "q0", "q1").alias("l"))
    every = quantiles(sketches, []).select(F.col("name").alias("any_name"), F.struct("n", "q0", "q1").alias("e"))
    both = groups.join(langs, F.col("lang").eqNullSafe(F.col("of")) & (F.col("name") == F.col("of_name"))).join(
        F.broadcast(every), F.col("name") == F.col("any_name"))  # a row for each share

    def blended(q: str) -> Column:
        own, lang = (n / (n + F.lit(BLEND)) for n in (F.col("n"), F.col("l.n")))
        return own * F.col(q) + (1 - own) * (lang * F.col(f"l.{q}") + (1 - lang) * F.col(f"e.{q}"))

    low, high = blended("q0"), blended("q1")
    ranges = []
    for name, (_, step) in SHARES.items():
        slack = reach * F.greatest(high - low, F.lit(step))
        ranges += [F.max(F.when(F.col("name") == name, v)).alias(f"{name}_{end}")
                   for end, v in (("low", low - slack), ("high", high + slack))]
    return both.groupBy("lang", "source").agg(*ranges)


def judge(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, reach: float = 3.0) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` (fewer than ``least_words``
    words, or over ``most_repeated`` per cent of them repeated), ``reasons`` (the
    shares outside the range of its language and source) and ``kept``.

    Null languages and sources form groups of their own; repeated rows are
    judged row by row.  An empty table gives an empty result.
    """
    counted = count_texts(docs).withColumn(
        "base_failed", (F.col("n_words") < least_words)
        | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    measured = fixed(counted.select("*", *[F.coalesce(F.try_divide(a, b), F.lit(0.0)).alias(k)
                                             for k, ((a, b), _) in SHARES.items()]),
                     "quality-shares")
    limits = thresholds(measured, reach).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source")), "left")
    reasons = F.filter(F.array(*[F.when((F.col(c) < F.col(f"{c}_low")) | (F.col(c) > F.col(f"{c}_high")), F.lit(c))
                                 for c in SHARES]), lambda c: c.isNotNull())
    return judged.select("doc_id", "lang", "source", *COUNTS, "base_failed", reasons.alias("reasons")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("reasons") == 0))
