"""Quotation integrity on hand-built rows against a plain-Python reading."""

from collections import Counter

from storebridge.operators.reports import quotation_gaps

# (tipo, id_proforma) outbox rows: type 3 rows are the order ledger; the type 6
# row names a quotation number but is not a ledger row.
LEDGER = [(3, 1), (3, 1), (3, 2), (3, 5), (3, None), (6, 7)]
# Quotation 3 has a header twice, 4 has lines only, 6 has a header only.
HEADERS = [(1,), (2,), (3,), (3,), (6,), (None,)]
LINES = [(1,), (1,), (2,), (3,), (4,), (4,), (None,)]


def gaps_by_hand(ledger, headers, lines):
    led = Counter(n for t, n in ledger if t == 3 and n is not None)
    head = Counter(n for (n,) in headers if n is not None)
    lin = Counter(n for (n,) in lines if n is not None)
    out = set()
    for n in set(led) | set(head) | set(lin):
        counts = (led[n], head[n], lin[n])
        if led[n] and not head[n]:
            out.add((n, "ledger_without_header") + counts)
        if lin[n] and not head[n]:
            out.add((n, "lines_without_header") + counts)
        if head[n] and not lin[n]:
            out.add((n, "header_without_lines") + counts)
        if head[n] > 1:
            out.add((n, "repeated_header") + counts)
    return out


def test_gaps_match_hand_reading(spark):
    ledger = spark.createDataFrame(LEDGER, "tipo tinyint, id_proforma bigint")
    headers = spark.createDataFrame(HEADERS, "negr bigint")
    lines = spark.createDataFrame(LINES, "negr bigint")
    got = {tuple(r) for r in quotation_gaps(ledger, headers, lines).collect()}
    want = gaps_by_hand(LEDGER, HEADERS, LINES)
    assert got == want
    assert got == {(5, "ledger_without_header", 1, 0, 0), (4, "lines_without_header", 0, 0, 2),
                   (6, "header_without_lines", 0, 1, 0), (3, "repeated_header", 0, 2, 1)}
