"""Credentials in texts, found by patterns and by a battery of randomness tests.

Patterns catch assignments to well-known names, access key ids and long
hexadecimal strings.  Beyond them every long unbroken token is tested.  Its
encoding is inferred from the characters used, and three statistics are taken:

* even use of the alphabet: the share of character pairs that are equal, which
  is the chi-squared statistic of uniformity on another scale;
* runs: how often digits, capitals and small letters take turns;
* serial correlation: how often vowels and consonants take turns, which words
  do far more often than chance.

Each gives the log-likelihood ratio of a random string in that encoding against
a readable identifier or path of that length.  Their sum decides: it must be so
high that few reports are false among all tokens of a length class (Benjamini
and Hochberg's procedure).

Everything is a column expression: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storebridge.llm.tables import fixed

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

KINDS = ("assign", "access", "hex", "random")
DIGITS, CAPITALS, SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VOWELS = "AEIOUYaeiouy"
CONSONANTS = "".join(c for c in CAPITALS + SMALL if c not in VOWELS)

# Encodings: pattern, size of the alphabet, and the chance that two neighbours in a
# random string are of different classes (digit, capital, small letter, other).
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", 16, 0.469),
    ("^([a-z]+|[A-Z]+)$", 26, 0.0),
    ("^([a-z2-7]+|[A-Z2-7]+)=*$", 32, 0.305),
    ("^([0-9a-z]+|[0-9A-Z]+)$", 36, 0.401),
    ("^[A-Za-z]+$", 52, 0.5),
    ("^[0-9A-Za-z]+$", 62, 0.622),
    ("", 64, 0.645),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _sums(sizes: Column) -> Column:
    """0 and the running totals of ``sizes``."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))


def _ends(sizes: Column) -> Column:
    """Running totals of a long array that is not empty.

    An array grows by copying, so totals are taken over blocks of about the
    root of its length and then moved by the totals of the blocks before.
    """
    def over_blocks(width: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(sizes), width), lambda at: _sums(F.slice(sizes, at, width)))
        return _let(blocks, lambda b: _let(_sums(F.transform(b, lambda x: F.element_at(x, -1))), lambda before: F.flatten(
            F.transform(b, lambda x, i: F.transform(F.slice(x, F.lit(2), F.size(x) - 1), lambda n: n + F.get(before, i))))))
    return _let(F.ceil(F.sqrt(F.size(sizes))).cast("int"), over_blocks)


def _cut(text: Column, pattern: str, group: int = 0) -> Column:
    """``text`` cut at the matches of ``pattern``, as structs (before, start, end, value):
    the text before a match, its place, and its ``group``.  The last one holds the
    text after all matches and a null value.

    Split and extraction cut at the same matches, so lengths add up to places.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")] if group else []
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("whole"), *value)
    size = lambda m: F.coalesce(F.length(m["whole"]), F.lit(0))
    cut = _let(parts, lambda p: _let(F.transform(p, lambda m: F.length(m["before"]) + size(m)), lambda sizes: F.zip_with(
        p, _ends(sizes), lambda m, end: F.struct(m["before"].alias("before"), (end - size(m)).alias("start"), end.alias("end"),
                                                 m["value" if group else "whole"].alias("value")))))
    # Most texts hold no match: one look tells, where cutting takes several.
    return F.when(text.rlike(pattern), cut).otherwise(F.array(F.struct(
        text.alias("before"), F.length(text).alias("start"), F.length(text).alias("end"), F.lit(None).cast("string").alias("value"))))


def _spans(cut: Column, kind: int, least: int) -> Column:
    """Places (start, kind, end) of the matches whose value has ``least`` characters."""
    return F.transform(F.filter(cut, lambda m: F.length(m["value"]) >= least), lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def _tokens(cut: Column) -> Column:
    """Long tokens in the text between assignments that hold a letter and no other span."""
    def of_part(part: Column) -> Column:
        found = F.filter(_cut(part["before"], TOKEN), lambda m: m["value"].rlike("[A-Za-z]")
                         & ~m["value"].rlike("[0-9a-f]{24}|AKIA[A-Z0-9]{16}"))
        at = part["start"] - F.length(part["before"])
        return F.transform(found, lambda m: F.struct((at + m["start"]).alias("start"), (at + m["end"]).alias("end"),
                                                     m["value"].alias("value")))
    return F.flatten(F.transform(F.filter(cut, lambda part: F.length(part["before"]) >= 20), of_part))


def _ratio(x: Column, random: Column, random_sd: Column, readable: float, readable_sd: Column) -> Column:
    """Log-likelihood ratio of two normal distributions at ``x``."""
    z0, z1 = (x - readable) / readable_sd, (x - random) / random_sd
    return F.ln(readable_sd / random_sd) + (F.least(z0 * z0, F.lit(60.0)) - z1 * z1) / 2


def _battery(token: Column) -> Column:
    """Of one token: its place, length class and surprise, which is -ln of the chance
    that a readable token looks as random (null if it looks readable).

    The means and deviations of readable tokens, and the share of them that reaches
    a given sum, were measured on 13,000 identifiers and paths of program sources.
    """
    def encoding(column: int) -> Callable[[Column], Column]:
        def of(v: Column) -> Column:
            chosen = F.lit(float(ENCODINGS[-1][column]))
            for e in reversed(ENCODINGS[:-1]):
                chosen = F.when(v.rlike(e[0]), float(e[column])).otherwise(chosen)
            return chosen
        return of

    def runs(text: Column, pattern: str) -> Column:
        """Runs by ``pattern`` in a text of V, C and dots, those of dots left out."""
        return F.length(F.replace(F.regexp_replace(text, pattern, "x"), F.lit("."), F.lit("")))

    def counts(t: Column) -> Column:
        v = t["value"]
        classes = F.translate(v, DIGITS + CAPITALS + SMALL, "0" * 10 + "A" * 26 + "a" * 26)
        sounds = F.regexp_replace(F.translate(v, VOWELS + CONSONANTS, "V" * len(VOWELS) + "C" * len(CONSONANTS)), "[^VC]", ".")
        equal = F.aggregate(F.array_distinct(F.split(v, "")), F.lit(0.0), lambda acc, c: _let(
            (F.length(v) - F.length(F.replace(v, c, F.lit("")))).cast("double"), lambda n: acc + n * (n - 1) / 2))
        return F.struct(
            t["start"].alias("start"), t["end"].alias("end"), F.length(v).cast("double").alias("n"),
            encoding(1)(v).alias("k"), encoding(2)(v).alias("mixed"), equal.alias("equal"),
            (F.length(F.regexp_replace(classes, "0+|A+|a+|[^0Aa]+", "x")) - 1).alias("changes"),
            (runs(sounds, "V+|C+") - runs(sounds, "[VC]+")).alias("turns"),
            (F.length(F.replace(sounds, F.lit("."), F.lit(""))) - runs(sounds, "[VC]+")).alias("pairs"))

    def evidence(s: Column) -> Column:
        pairs, root = s["n"] * (s["n"] - 1) / 2, F.sqrt(s["n"])
        even = _ratio(s["equal"] / pairs, 1 / s["k"], F.sqrt((1 - 1 / s["k"]) / s["k"] / pairs), 0.061, 0.1 / root)
        classes = F.when(s["k"] == 26, -5.0).otherwise(  # one case and no digit: most often a compound word
            _ratio(s["changes"] / (s["n"] - 1), s["mixed"], 0.52 / root, 0.25, 0.45 / root))
        sounds = F.when(s["pairs"] < 4, 0.0).otherwise(
            _ratio(s["turns"] / s["pairs"], F.lit(0.354), 0.56 / F.sqrt(s["pairs"]), 0.71, 0.56 / F.sqrt(s["pairs"])))
        return even + classes + sounds

    return _let(counts(token), lambda s: _let(evidence(s), lambda e: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.least(F.floor(F.log2(s["n"] / 20) * 2), F.lit(8)).cast("int").alias("size"),
        F.when(e > 0, F.floor(4 * (4.6 + 0.8 * F.least(e, F.lit(60.0))))).cast("int").alias("surprise"))))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end by start, then kind."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, false_share: float = 0.05, with_rows: bool = False) -> DataFrame:
    """Secrets in every document: ``base`` (spans of the patterns) and ``spans`` (with
    the random tokens outside them), each an array of (start, kind, end), in
    code points with the end exclusive.  ``kind`` indexes ``KINDS``.

    A token takes part in the tests from 20 characters on.  ``false_share`` bounds the
    expected share of false reports per length class.  A null text counts as empty;
    repeated rows each give a row; an empty table gives an empty one.  ``with_rows``
    adds the input row as the struct ``row``.
    """
    kept = ["row"] if with_rows else []
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        *[F.struct(*[docs[c] for c in docs.columns]).alias(c) for c in kept])
    found = fixed(texts.withColumn("assigned", _cut(F.col("text"), ASSIGN, 2)).select(
        "doc_id", *kept, F.concat(_spans(F.col("assigned"), 0, 6), _spans(_cut(F.col("text"), ACCESS), 1, 20),
                                  _spans(_cut(F.col("text"), HEX), 2, 24)).alias("base"),
        F.transform(_tokens(F.col("assigned")), _battery).alias("tokens")), "secret-spans")
    # How many tokens of a length class reach each level of surprise, from the top;
    # the lowest level whose expected false reports stay within the share is the limit.
    levels = found.select(F.explode("tokens").alias("t")).groupBy("t.size", "t.surprise").count()
    ranked = levels.selectExpr(
        "size", "surprise", "sum(count) over (partition by size) as m",
        "sum(count) over (partition by size order by surprise desc nulls last) as reached")
    limits = ranked.where(F.exp(-F.col("surprise") / 4) * F.col("m") <= false_share * F.col("reached")).groupBy(
        "size").agg(F.min("surprise").alias("least")).agg(
        F.map_from_entries(F.collect_list(F.struct("size", "least"))).alias("limits"))  # at most 9 classes
    added = F.transform(F.filter("tokens", lambda t: F.coalesce(
        t["surprise"] >= F.try_element_at("limits", t["size"]), F.lit(False))),
        lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return found.join(F.broadcast(limits)).select("doc_id", *kept, "base", F.concat("base", added).alias("spans"))


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping spans
    become one.  A column n_chars, if there is one, follows the new text."""
    found = find_secrets(docs, with_rows=True)
    text = F.col("row.text")
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    clean = F.aggregate(F.array_sort("spans"), state, lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] < acc["at"], acc["done"]).otherwise(F.concat(
            acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))).alias("done")),
        lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))
    changed = found.select("row", F.when(F.size("spans") > 0, clean).otherwise(text).alias("text"), F.size("spans").alias("n"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n") > 0, F.length("text").cast("long")).otherwise(
        F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return changed.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def listed_secrets(docs: DataFrame) -> DataFrame:
    """Per document: number of spans by pattern, a digest of those spans, and all spans as text."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS[:3])]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
