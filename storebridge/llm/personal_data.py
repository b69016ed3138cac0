"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Fixed patterns find the standard spellings.  A character tagger (bidirectional
LSTM with CRF transitions), trained on labelled spans, adds other spellings,
such as phone numbers without a country code.  It reads overlapping windows;
each character takes its tag from the window in whose middle it stands, and
runs of equal tags make the spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.llm.tables import slices
from storebridge.llm.tagger import N_CLASSES, Tagger, classes

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)*+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile(r"[\d@]| at |\(at\)")


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = 0
    for n, d in enumerate(map(int, reversed(digits))):
        d *= 1 + n % 2
        total += d - 9 * (d > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the standard spellings, leftmost and without overlap
    within a kind.  Time is linear even in texts of a single run."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            found.append((0, start, done := host.end()))
        else:
            done = at + 1
        at = text.find("@", done)
    for m in DOTTED.finditer(text):
        parts, start = m.group().split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            end = start + len(".".join(parts[k:k + 4]))
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts[k:k + 4]):
                found.append((1, start, end))
            start = end + 1
    for m in DIGITS.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append((3, *m.span()))
    return found


def _made_up(rng: np.random.Generator, words: list[str]) -> tuple[int, str]:
    """An invented item and its kind plus 1, or a look-alike with 0."""
    d = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    w = lambda: "".join(c for c in words[rng.integers(len(words))].lower() if "a" <= c <= "z")[:9] or "x"
    pick = lambda *options: options[rng.integers(len(options))]
    kind = int(rng.integers(0, 7))
    if kind == 1:
        host = f"{w()}{pick('', d(1))}.{pick('example', w())}.{pick('com', 'org', 'net')}"
        return 1, pick(f"{w()}.{w()}@{host}", f"{d(2)}@{host}", f"{w()}_{d(2)}@{host}", f"{w()} (at) {host}", f"{w()} at {host}")
    if kind == 2:
        return 2, ".".join(str(x) for x in rng.integers(0, 256, 4))
    if kind == 3:
        n = d(16)
        return 3, pick(n, *(s.join(n[i:i + 4] for i in range(0, 16, 4)) for s in " -."))
    if kind == 4:
        a, b, c = d(3), d(3), d(4)
        return 4, pick(f"+{d(1)} ({a}) {b}-{c}", f"+{d(2)} {a} {b} {c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{d(11)}", f"{a}.{b}.{c}")
    return 0, pick(d(4), f"20{d(2)}-0{d(1)}-1{d(1)}", f"{d(2)}.{d(2)}", f"v{d(1)}.{d(1)}.{d(1)}", f"{d(1)},{d(3)},{d(3)}",
                   f'token = "{rng.bytes(20).hex()}"', f"{d(2)}:{d(2)}:{d(2)}", f"/{w()}/{d(3)}?page={d(1)}", f"{d(5)} {w()}",
                   f"{w()} at {w()}. {w()}", f"#{d(6)}", f"AKIA{d(16)}", f"${d(3)}.{d(2)}")


def training_windows(texts: list[str], n: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the given texts with invented items put in, and their tags.
    Spans that the fixed patterns find in the texts themselves are labelled too."""
    rng = np.random.default_rng(seed)
    texts = [t for t in texts if t and t.strip()] or ["some words of text"]
    x, y = np.full((n, WINDOW), N_CLASSES - 1), np.zeros((n, WINDOW), int)
    for row in range(n):
        text = texts[rng.integers(len(texts))]
        at = int(rng.integers(max(1, len(text) - WINDOW)))
        text = text[at:at + WINDOW]
        tags = np.zeros(len(text), int)
        for kind, a, b in base_spans(text):
            tags[a:b] = kind + 1
        kind, item = _made_up(rng, text.split() or ["x"])
        cut = int(rng.integers(len(text) + 1))
        left, right = (" " if rng.random() < 0.8 else "" for _ in range(2))
        whole = text[:cut] + left + item + right + text[cut:]
        tags = np.concatenate([tags[:cut], np.zeros(len(left), int), np.full(len(item), kind),
                               np.zeros(len(right), int), tags[cut:]])
        skip = int(rng.integers(0, max(1, len(whole) - WINDOW + 1)))
        own = classes(whole[skip:skip + WINDOW])
        x[row, :len(own)], y[row, :len(own)] = own, tags[skip:skip + WINDOW]
    return x, y


def fit(docs: DataFrame, sample: int = 400, windows: int = 2500, longest: int = 100_000) -> Tagger:
    """Train a tagger on ``windows`` windows around about ``sample`` texts of up to
    ``longest`` characters, chosen by a hash of their id.

    Only the chosen texts move: each task picks its own by the hash, whatever the number of
    documents.  Without any text, the windows hold made-up data alone.
    """
    usable = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & (F.length("text") <= longest))
    share = min(1.0, sample / max(1, docs.count()))
    chosen = usable.where(F.xxhash64("doc_id", F.lit("tagger")) <= min(int((2 * share - 1) * 2 ** 63), 2 ** 63 - 1))
    texts = sorted(chosen.limit(2 * sample).toArrow().column("text").to_pylist())
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(*training_windows(texts, windows))
    return tagger


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged span holds what its kind needs."""
    digits = "".join(c for c in text if "0" <= c <= "9")
    if kind == 0:
        return bool(re.search(r"@| at |\(at\)", text)) and "." in text.strip(".")
    if kind == 1:
        parts = text.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and bool(re.fullmatch(r"[+(]?[0-9][0-9 ().-]*[0-9]", text))


def tagged_spans(texts: list[str], tagger: Tagger, batch: int = 2048) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of the tagger's spans in each text.

    Windows advance by half their length.  Every kind holds a digit, an @ or an
    "at", so reading starts around these and goes on as long as a span reaches the
    edge of what was read; the other windows hold nothing to find.
    """
    half, quarter = WINDOW // 2, WINDOW // 4
    tags, codes = [None] * len(texts), [None] * len(texts)
    wanted = set()
    for k, text in enumerate(texts):
        near = {m.start() // half for m in HINT.finditer(text)}
        if near:
            codes[k], tags[k] = classes(text), np.zeros(len(text) + WINDOW, np.int8)
            wanted |= {(k, max(0, n + j)) for n in near for j in (-2, -1, 0, 1)}
    known = set()
    while wanted:
        todo = sorted((k, n) for k, n in wanted if n * half < len(texts[k]))
        known |= wanted
        wanted = set()
        for at in range(0, len(todo), batch):
            rows = np.full((min(batch, len(todo) - at), WINDOW), N_CLASSES - 1)
            for row, (k, n) in zip(rows, todo[at:at + batch]):
                own = codes[k][n * half:n * half + WINDOW]
                row[:len(own)] = own
            for (k, n), own in zip(todo[at:at + batch], tagger.decode(rows.T).T):
                lo, start = 0 if n == 0 else quarter, n * half
                tags[k][start + lo:start + WINDOW - quarter] = own[lo:WINDOW - quarter]
                if n and own[lo]:
                    wanted.add((k, n - 1))
                if own[WINDOW - quarter - 1]:
                    wanted.add((k, n + 1))
        wanted -= known
    out = []
    for text, own in zip(texts, tags):
        found = []
        if own is not None:
            own = own[:len(text)]
            edges = np.flatnonzero(np.diff(own, prepend=0, append=0))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if own[a]:
                    while a < b and not (text[a].isalnum() or text[a] in "+("):
                        a += 1
                    while b > a and not text[b - 1].isalnum():
                        b -= 1
                    alone = not (a and text[a - 1].isalnum() or text[b:b + 1].isalnum())
                    if a < b and alone and _plausible(int(own[a]) - 1, text[a:b]):
                        found.append((int(own[a]) - 1, a, b))
        out.append(found)
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Per document: ``base`` (spans of the patterns) and ``spans`` (with those of the
    tagger that overlap none of them), arrays of (kind, start, end) in order, in code
    points with the end exclusive.  ``kind`` indexes ``KINDS``.

    A null text counts as empty; repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            base = [base_spans(t) for t in texts]
            more = [[s for s in got if all(s[2] <= a or b <= s[1] for _, a, b in own)]
                    for got, own in zip(tagged_spans(texts, shared.value), base)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([named(b) for b in base], span),
                 pa.array([named(b + m) for b, m in zip(base, more)], span)], ["doc_id", "base", "spans"])

    kind = "array<struct<kind:int,start:int,end:int>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, f"doc_id long, base {kind}, spans {kind}")
