"""A plain-Python reading of the order intake rules, row by row, used to
check the Spark jobs on the sample tables."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

PLAIN_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
STATUS = {"pending": 1, "processing": 2, "on-hold": 3, "completed": 4, "cancelled": 5, "refunded": 6, "failed": 7}


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def signature_ok(secret, body, sig):
    if body is None:
        return False
    mac = hmac.new(secret.encode(), body.encode("utf-8"), hashlib.sha256).digest()
    return sig == base64.b64encode(mac).decode()


def strict_json(text):
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)
    try:
        return True, json.loads(text, object_pairs_hook=no_dupes)
    except (ValueError, TypeError):
        return False, None


def classify(d, secret):
    body = d["body"]
    media = (d["content_type"] or "").split(";")[0].strip().lower()
    if body is None or body == "":
        return "rejected"
    if media == "application/x-www-form-urlencoded" and re.search(r"webhook_id=[0-9]", body):
        return "ping"
    if media != "application/json":
        return "rejected"
    if not signature_ok(secret, body, d["signature"]):
        return "rejected"
    ok, _ = strict_json(body)
    return "accepted" if ok else "rejected"


def total_of(doc):
    t = doc.get("total")
    if isinstance(t, str) and PLAIN_DECIMAL.match(t):
        return Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if isinstance(t, (int, float)) and not isinstance(t, bool):
        return Decimal(str(t)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def distinct(deliveries):
    seen = {}
    for d in deliveries:
        seen.setdefault(d["delivery_id"], d)
    return list(seen.values())


def intake(folder, secret):
    """Outcome per delivery: {delivery_id: (order_id, outcome, negr)}."""
    ds = distinct(rows(folder, "webhook_deliveries"))
    ledger = {r["id_venta"] for r in rows(folder, "sync_outbox") if r["tipo"] == 3 and r["id_venta"] is not None}
    last_id = max((r["negr"] for r in rows(folder, "erp_proformas")), default=0)
    has_rate = len(rows(folder, "exchange_rates")) > 0
    verdict, docs = {}, {}
    for d in ds:
        verdict[d["delivery_id"]] = classify(d, secret)
        ok, doc = strict_json(d["body"]) if d["body"] else (False, None)
        docs[d["delivery_id"]] = doc if ok and isinstance(doc, dict) else None
    first = {}
    for d in ds:
        doc = docs[d["delivery_id"]]
        if verdict[d["delivery_id"]] != "accepted" or doc is None or not isinstance(doc.get("id"), int):
            continue
        key = (d["received_at"], d["delivery_id"])
        oid = doc["id"]
        if oid not in first or key < first[oid]:
            first[oid] = key
    bookable = []
    for oid, (ts, did) in first.items():
        doc = docs[did]
        if oid in ledger:
            continue
        if has_rate and total_of(doc) is not None and len(doc.get("line_items") or []) > 0:
            bookable.append((ts, oid))
    negr = {oid: last_id + i + 1 for i, (_, oid) in enumerate(sorted(bookable))}
    out = {}
    for d in ds:
        did = d["delivery_id"]
        doc = docs[did]
        oid = doc.get("id") if isinstance(doc, dict) and isinstance(doc.get("id"), int) else None
        v = verdict[did]
        if v != "accepted":
            out[did] = (oid, v, None)
        elif oid is None:
            out[did] = (None, "rejected", None)
        elif oid in ledger or first[oid][1] != did:
            out[did] = (oid, "duplicate", None)
        elif oid in negr:
            out[did] = (oid, "new", negr[oid])
        else:
            out[did] = (oid, "rejected", None)
    return out, docs


def vat(total, rate=Decimal(18)):
    net = total / (1 + rate / 100)
    q = Decimal("0.01")
    return net.quantize(q, ROUND_HALF_UP), (total - net).quantize(q, ROUND_HALF_UP)
