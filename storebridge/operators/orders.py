"""Order intake: signed webhook deliveries to ERP quotations.

A delivery is authenticated on its raw body before anything is parsed.  Bodies
are parsed once into VARIANT and read field by field with their JSON types
checked, so a malformed order is rejected with a reason instead of failing the
batch.  Duplicate detection is an anti join against the ledger plus a
``min`` aggregation per order (earliest delivery wins); both combine map-side,
so an order delivered thousands of times costs no more than one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storebridge.config import SyncConfig
from storebridge.functions import json as J
from storebridge.functions.crypto import signature_matches
from storebridge.functions.money import plain_decimal, vat_split
from storebridge.functions.numbering import number_rows
from storebridge.functions.text import strip_ws
from storebridge.functions.times import local_to_utc, parse_local_iso
from storebridge.operators.pricing import selling_unit
from storebridge.operators.reports import latest_official_rate
from storebridge.session import materialize as materialize_df

# Shop order status names and their ledger codes.
ORDER_STATUS_CODES = {"pending": 1, "processing": 2, "on-hold": 3, "completed": 4,
                      "cancelled": 5, "refunded": 6, "failed": 7}

# Shipping entries whose title reads like "recogida ... local" are store pickup: no charge line.
PICKUP_TITLE = r"(?i)recogida.+local"

HEADER_COLUMNS = ["negr", "fecha", "codtda", "codclt", "vventa", "vigv", "pventa", "tasaigv", "moneda", "tcambio",
                  "observ", "codpago", "usuario", "status", "codcondi", "fechapro", "nombrefac", "negrfac"]
LINE_COLUMNS = ["codtda", "coditm", "unidad", "cantidad", "pventatot", "cantegr", "unidadegr", "status",
                "tasaigv", "negr"]
PARSED_COLUMNS = ["delivery_id", "order_id", "status", "date_created", "total", "first_name", "last_name",
                  "company", "line_items", "shipping_lines", "meta_data"]


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery once.  A delivery landed twice is an exact copy, so a hash
    ``distinct`` suffices (it combines map-side and never sorts the bodies)."""
    return deliveries.distinct()


def _media_type(content_type: Column) -> Column:
    return F.lower(F.trim(F.split(F.coalesce(content_type, F.lit("")), ";").getItem(0)))


def _secret(secret: str) -> str:
    if not secret:
        raise ValueError("a webhook secret is required")
    return secret


def verify_signatures(deliveries: DataFrame, secret: str) -> DataFrame:
    """``ok`` when the signature is the base64 HMAC-SHA256 of the raw body under ``secret``."""
    return distinct_deliveries(deliveries).select(
        "delivery_id", signature_matches(_secret(secret), F.col("body"), F.col("signature")).alias("ok"))


def _line_item(x: Column) -> Column:
    return F.struct(J.any_field(x, "id", "bigint").alias("id"), J.any_field(x, "sku", "string").alias("sku"),
                    J.any_field(x, "name", "string").alias("name"),
                    J.number_field(x, "quantity", "decimal(15,4)").alias("quantity"),
                    J.number_field(x, "price", "decimal(18,6)").alias("price"))


def _shipping_line(x: Column) -> Column:
    return F.struct(J.any_field(x, "method_title", "string").alias("method_title"),
                    J.any_field(x, "total", "string").alias("total"))


def _meta_entry(x: Column) -> Column:
    return F.struct(J.any_field(x, "id", "bigint").alias("id"), J.any_field(x, "key", "string").alias("key"),
                    J.any_field(x, "value", "string").alias("value"))


def _array(doc: Column, key: str, element) -> Column:
    items = F.try_variant_get(doc, f"$.{key}", "array<variant>")
    return F.transform(F.coalesce(items, F.array().cast("array<variant>")), element)


def _total(doc: Column) -> Column:
    return plain_decimal(J.text_field(doc, "total"))


def prepare_deliveries(deliveries: DataFrame, secret: str, materialize: bool = True) -> DataFrame:
    """Classify and parse each distinct delivery once.

    Verdict, first rule wins: no body → rejected; a form body carrying
    ``webhook_id=<digit>`` → ping; not JSON content → rejected; bad signature →
    rejected; body not valid JSON → rejected; else accepted.  The signature is
    checked on the raw body before the body is read.  For an accepted JSON
    object the order fields are typed; otherwise they are null.

    The body is parsed and the signature computed in a projection of their
    own, so each happens once per delivery; the typed result is checkpointed
    (``materialize``) because every intake step reads it.
    """
    out = typed_deliveries(distinct_deliveries(deliveries), secret)
    return materialize_df(out) if materialize else out


def typed_deliveries(d: DataFrame, secret: str) -> DataFrame:
    """``prepare_deliveries`` row by row, so that it also works on a stream."""
    secret = _secret(secret)
    media = _media_type(F.col("content_type"))
    body = F.col("body")
    first = d.select(
        "delivery_id", "received_at", "body",
        (body.isNull() | (body == "")).alias("_empty"),
        ((media == "application/x-www-form-urlencoded") & F.coalesce(body.rlike("webhook_id=[0-9]"), F.lit(False)))
        .alias("_ping"),
        (media != "application/json").alias("_not_json_type"),
        signature_matches(secret, body, F.col("signature")).alias("_sig_ok"),
        J.parse_strict(body).alias("doc"))
    rules = [
        (F.col("_empty"), "rejected", "empty body"),
        (F.col("_ping"), "ping", None),
        (F.col("_not_json_type"), "rejected", "content type is not application/json"),
        (~F.col("_sig_ok"), "rejected", "signature mismatch"),
        (F.col("doc").isNull(), "rejected", "body is not valid JSON"),
    ]
    verdict, reason = F.lit("accepted"), F.lit(None).cast("string")
    for cond, v, r in reversed(rules):
        verdict = F.when(cond, F.lit(v)).otherwise(verdict)
        reason = F.when(cond, F.lit(r).cast("string")).otherwise(reason)
    doc = F.col("doc")
    is_obj = J.is_object(doc)
    def take(c):
        return F.when(is_obj, c)

    return first.select(
        "delivery_id", "received_at", verdict.alias("verdict"), reason.alias("reason"), is_obj.alias("is_obj"),
        take(J.any_field(doc, "id", "bigint")).alias("order_id"),
        take(J.any_field(doc, "status", "string")).alias("status"),
        take(parse_local_iso(J.text_field(doc, "date_created"))).alias("date_created"),
        take(_total(doc)).alias("total"),
        take(J.any_field(doc, "billing.first_name", "string")).alias("first_name"),
        take(J.any_field(doc, "billing.last_name", "string")).alias("last_name"),
        take(J.any_field(doc, "billing.company", "string")).alias("company"),
        take(_array(doc, "line_items", _line_item)).alias("line_items"),
        take(_array(doc, "shipping_lines", _shipping_line)).alias("shipping_lines"),
        take(_array(doc, "meta_data", _meta_entry)).alias("meta_data"))


def classify_deliveries(deliveries: DataFrame, secret: str) -> DataFrame:
    """Verdict and reason of every distinct delivery (see ``prepare_deliveries``)."""
    return prepare_deliveries(deliveries, secret).select("delivery_id", "verdict", "reason")


def parse_orders(prepared: DataFrame) -> DataFrame:
    """Typed order rows of accepted deliveries whose body is a JSON object,
    with ``received_at`` for picking each order's first delivery."""
    return (prepared.filter((F.col("verdict") == "accepted") & F.col("is_obj"))
            .select(*PARSED_COLUMNS, "received_at"))


def _meta_value(key: str) -> Column:
    first = F.get(F.filter("meta_data", lambda m: m["key"] == key), 0)
    return F.coalesce(first["value"], F.lit(""))


def billing_fields(parsed: DataFrame) -> DataFrame:
    """Receipt type, tax id and national id from the order metadata ('' when missing)."""
    return parsed.select("delivery_id", "order_id", _meta_value("billing_ruc").alias("ruc"),
                         _meta_value("billing_dni").alias("dni"),
                         _meta_value("billing_comprobante").alias("comprobante"))


def _note() -> Column:
    def s(c):
        return F.coalesce(c if isinstance(c, Column) else F.col(c), F.lit(""))
    return F.concat(F.lit("VENTA ECOMMERCE - TIPO:"), _meta_value("billing_comprobante"),
                    F.lit(" - RUC: "), _meta_value("billing_ruc"),
                    F.lit(" - RazonSocial: "), s("company"),
                    F.lit(" - DNI: "), _meta_value("billing_dni"),
                    F.lit(" - NOMBRES: "), s("first_name"), F.lit(" "), s("last_name"))


def order_notes(parsed: DataFrame) -> DataFrame:
    """The quotation note recording receipt type, tax id, company, national id and buyer."""
    return parsed.select("delivery_id", "order_id", _note().alias("observ"))


def order_times(parsed: DataFrame, zone: str = "America/Lima") -> DataFrame:
    """Each order's local creation time and the same instant in UTC."""
    return (parsed.filter(F.col("date_created").isNotNull())
            .select("delivery_id", "order_id", F.col("date_created").alias("local"),
                    local_to_utc(F.col("date_created"), zone).alias("utc")))


def vat_amounts(parsed: DataFrame, rate: Decimal = Decimal("18")) -> DataFrame:
    """Gross total split into net and VAT, for orders whose total parses."""
    net, vat = vat_split(F.col("total"), rate)
    return (parsed.filter(F.col("total").isNotNull())
            .select("delivery_id", "order_id", F.col("total").alias("pventa"), net.alias("vventa"),
                    vat.alias("vigv")))


def _charged(shipping: Column) -> Column:
    return F.filter(shipping, lambda s: ~F.coalesce(s["method_title"].rlike(PICKUP_TITLE), F.lit(False)))


def shipping_charge_lines(parsed: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """A charge line per shipping entry except store pickup; free shipping stays."""
    rows = parsed.select("delivery_id", "order_id", F.posexplode("shipping_lines").alias("p", "s"))
    charged = ~F.coalesce(F.col("s.method_title").rlike(PICKUP_TITLE), F.lit(False))
    return rows.filter(charged).select(
        "delivery_id", "order_id", (F.col("p") + 1).cast("int").alias("pos"), F.col("s.method_title").alias("method_title"),
        F.lit(cfg.shipping_sku).alias("coditm"), F.lit("UND").alias("unidad"),
        F.lit(1).cast("decimal(15,4)").alias("cantidad"), plain_decimal(F.col("s.total")).alias("amount"),
        F.lit("").alias("status"))


def ledger_ids(outbox: DataFrame) -> DataFrame:
    """Orders already synced: ids of the web-sale ledger rows (tipo 3)."""
    return (outbox.filter((F.col("tipo") == 3) & F.col("id_venta").isNotNull())
            .select(F.col("id_venta").alias("order_id")).distinct())


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """Each order's first accepted delivery: earliest received_at, then smallest delivery_id."""
    first = F.min(F.struct("received_at", "delivery_id")).alias("f")
    return (parsed.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(first)
            .select("order_id", F.col("f.delivery_id").alias("delivery_id"), F.col("f.received_at").alias("received_at")))


def new_orders(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accepted orders with no ledger row, each with the delivery that carries it."""
    return first_deliveries(parsed).join(ledger, "order_id", "left_anti")


def flag_synced(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each order seen in the deliveries, flagged when the ledger already holds it."""
    orders = parsed.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    known = ledger.select("order_id", F.lit(True).alias("synced"))
    return orders.join(known, "order_id", "left").select("order_id", F.coalesce("synced", F.lit(False)).alias("synced"))


def intake_candidates(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """New orders with the parsed content of their first delivery and whether it can be booked."""
    firsts = new_orders(parsed, ledger)
    body = parsed.drop("order_id", "received_at")
    j = firsts.join(body, "delivery_id")
    bookable = F.col("total").isNotNull() & (F.size("line_items") > 0)
    reason = (F.when(F.size("line_items") == 0, "order has no line items")
              .when(F.col("total").isNull(), "total is not a plain decimal number"))
    return j.withColumn("bookable", bookable).withColumn("reject_reason", F.when(~bookable, reason))


def assign_proforma_ids(candidates: DataFrame, last_id: Column | int) -> DataFrame:
    """Consecutive quotation numbers after ``last_id`` for bookable new orders,
    in order of first delivery time, then order id."""
    bookable = candidates.filter("bookable").select("order_id", "received_at")
    return number_rows(bookable, ["received_at", "order_id"], last_id + 1 if isinstance(last_id, int)
                       else last_id + F.lit(1), "negr").select("order_id", "negr")


def last_proforma_id(proformas: DataFrame) -> Column:
    return proformas.select(F.coalesce(F.max("negr"), F.lit(0)).cast("bigint")).scalar()


def proforma_headers(numbered: DataFrame, rates: DataFrame, cfg: SyncConfig) -> DataFrame:
    """One quotation header per numbered order (needs the parsed order columns and ``negr``)."""
    rate = latest_official_rate(rates).select("oficial").scalar()
    net, vat = vat_split(F.col("total"), cfg.vat_rate)
    when_made = local_to_utc(F.col("date_created"), cfg.zone)
    tasa = F.lit(cfg.vat_rate).cast("decimal(5,2)")
    return numbered.withColumn("tcambio", rate).select(
        "order_id", "negr", when_made.alias("fecha"), F.lit(cfg.store).alias("codtda"),
        F.lit(cfg.customer).alias("codclt"), net.alias("vventa"), vat.alias("vigv"),
        F.col("total").cast("decimal(18,2)").alias("pventa"), tasa.alias("tasaigv"),
        F.lit(cfg.currency).alias("moneda"), F.col("tcambio").cast("decimal(10,4)").alias("tcambio"),
        _note().alias("observ"), F.lit(cfg.payment_code).alias("codpago"), F.lit(cfg.usuario).alias("usuario"),
        F.lit(" ").alias("status"), F.lit(cfg.terms_code).alias("codcondi"), when_made.alias("fechapro"),
        F.lit(cfg.invoice_name).alias("nombrefac"), F.lit(cfg.invoice_number).alias("negrfac"))


def proforma_lines(numbered: DataFrame, prices: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Item lines (1..n in array order) then charged shipping lines (n+1.. in
    array order) of each numbered order."""
    items = numbered.select("order_id", "negr", F.posexplode("line_items").alias("p", "it"))
    wanted = items.select(strip_ws(F.col("it.sku")).alias("sku"))
    units = selling_unit(prices, wanted).select(F.col("coditm").alias("_sku"), F.col("unidad").alias("_unit"))
    items = items.join(units, strip_ws(F.col("it.sku")) == units["_sku"], "left")
    item_lines = items.select(
        "order_id", (F.col("p") + 1).cast("int").alias("line_no"), F.col("it.sku").alias("coditm"),
        F.coalesce("_unit", F.lit("UND")).alias("unidad"), F.col("it.quantity").alias("cantidad"),
        (F.col("it.quantity") * F.col("it.price")).cast("decimal(34,10)").alias("pventatot"),
        F.lit(" ").alias("status"), "negr")
    ship = numbered.select("order_id", "negr", F.size("line_items").alias("n_items"),
                           F.posexplode(_charged(F.col("shipping_lines"))).alias("p", "s"))
    ship_lines = ship.select(
        "order_id", (F.col("n_items") + F.col("p") + 1).cast("int").alias("line_no"),
        F.lit(cfg.shipping_sku).alias("coditm"), F.lit("UND").alias("unidad"),
        F.lit(1).cast("decimal(15,4)").alias("cantidad"),
        plain_decimal(F.col("s.total")).cast("decimal(34,10)").alias("pventatot"), F.lit("").alias("status"), "negr")
    lines = item_lines.unionByName(ship_lines)
    return lines.select("order_id", "line_no", F.lit(cfg.store).alias("codtda"), "coditm", "unidad", "cantidad",
                        "pventatot", F.col("cantidad").alias("cantegr"), F.col("unidad").alias("unidadegr"), "status",
                        F.lit(cfg.vat_rate).cast("decimal(5,2)").alias("tasaigv"), "negr")


def status_code(status: Column) -> Column:
    """Ledger code of a shop order status, exact match; null when unknown."""
    codes = F.create_map(*[x for k, v in ORDER_STATUS_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(codes, status).cast("tinyint")


def ledger_rows(numbered: DataFrame) -> DataFrame:
    """The outbox ledger row of each booked order: order id, quotation number, status code."""
    return numbered.select(F.col("order_id").alias("id_venta"), F.col("negr").alias("id_proforma"),
                           F.lit(3).cast("tinyint").alias("tipo"), status_code(F.col("status")).alias("ecommerce_status"))
