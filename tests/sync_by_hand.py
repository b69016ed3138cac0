"""Plain-Python readings of payload decoding and patch rules, row by row."""

from __future__ import annotations

import json
from decimal import Decimal

TEXT = ["descripcion", "unidad", "codean"]
NUMBERS = {"categoria": int, "woocommerce_id_cat": int, "stockmin": Decimal, "activo": int,
           "precio": Decimal, "woocommerce_id": int}


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def decode(text):
    """(valid, fields) for one payload text."""
    empty = {k: None for k in TEXT + list(NUMBERS)}
    if text is None or text.strip() == "":
        return False, empty
    try:
        obj = json.loads(text, object_pairs_hook=_no_dupes, parse_float=Decimal)
    except ValueError:
        return False, empty
    if not isinstance(obj, dict):
        return False, empty
    out = {}
    for k in TEXT:
        v = obj.get(k)
        out[k] = (v.strip() or None) if isinstance(v, str) else None
    for k, kind in NUMBERS.items():
        v = obj.get(k)
        if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
            out[k] = None
        else:
            out[k] = int(v) if kind is int else Decimal(v)
    return True, out


def differs(a, b):
    """Null-aware inequality; numbers by value."""
    if a is None and b is None:
        return False
    if a is None or b is None:
        return True
    return a != b


def product_patch(fields, shop):
    changed, out = [], {}
    d = fields
    if d["descripcion"] is not None and d["descripcion"] != shop["name"]:
        changed.append("name")
        out["name"] = d["descripcion"]
    ean = d["codean"] if d["codean"] is not None else ""
    if differs(d["codean"], shop["ean"]):
        changed.append("ean")
        out["ean"] = ean
    if differs(d["unidad"], shop["short_description"]):
        changed.append("short_description")
        out["short_description"] = d["unidad"] if d["unidad"] is not None else ""
    if differs(d["stockmin"], shop["low_stock_amount"]):
        changed.append("low_stock_amount")
        out["low_stock_amount"] = None if d["stockmin"] == 0 else d["stockmin"]
    cat = d["woocommerce_id_cat"] if d["woocommerce_id_cat"] is not None else 0
    if cat not in [c["id"] for c in (shop["categories"] or [])]:
        changed.append("category_id")
        out["category_id"] = cat
    return changed, out
