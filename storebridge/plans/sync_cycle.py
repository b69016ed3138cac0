"""One incremental sync cycle, and repeated cycles until the outbox drains.

A cycle takes the compacted outbox (at most ``compact_limit`` events), sends
categories first and, if there are category upserts, leaves products for the
next cycle.  Otherwise it sends creates, or updates when there are no
creates.  In the default mode that matches the ERP's own sync: with creates
present, update events are acknowledged without being sent, and creates use
one event per SKU with stock 0.  ``safe=True`` sends creates and updates
together, builds creates the way the full sync does, keeps one event per
store when compacting, and purges only events no newer than what was sent.

Whether categories go is settled first: where they do, no request for a product is
worked out, as none would be sent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.config import SyncConfig
from storebridge.session import materialize, path_exists
from storebridge.operators import outbox as OB
from storebridge.operators import sync as S
from storebridge.operators.snapshots import current_categories
from storebridge.plans import requests

PLAN_COLUMNS = ["id", "tipo", "route", "sku", "action", "sent", "acknowledged"]
PATCH_FIELDS = ("name string, ean string, short_description string, low_stock_amount decimal(15,4), category_id int, "
                "regular_price decimal(18,2), stock_quantity decimal(15,4)")


@dataclass
class CyclePlan:
    events: DataFrame      # one row per compacted event: PLAN_COLUMNS
    categories: DataFrame  # category upsert payload: id, cod_cat_local, name, shop_id
    creates: DataFrame     # create payloads
    updates: DataFrame     # sparse patches that change something: id, shop_id, fields..., changed
    removed: DataFrame     # outbox ids to delete once the shop accepted the requests


def plan_cycle(outbox: DataFrame, shop: DataFrame, products: DataFrame, prices: DataFrame,
               cfg: SyncConfig = SyncConfig(), lines: DataFrame | None = None,
               categories: DataFrame | None = None, stock: DataFrame | None = None,
               scratch: str | None = None) -> CyclePlan:
    """The plan of one cycle.

    Without a limit on its events, a cycle can be as large as the outbox.  What several steps
    read is then better kept as Parquet, compressed and read by column: in the folder
    ``scratch``, where the next cycle's plan replaces it.
    """
    def keep(rows: DataFrame, name: str) -> DataFrame:
        if scratch is None:
            return materialize(rows)
        rows.write.mode("overwrite").parquet(f"{scratch}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch}/{name}")

    compacted = keep(OB.compact_outbox(outbox, cfg.compact_limit, by_store=cfg.safe), "compacted")
    bounded = cfg.compact_limit is not None
    cat_payload = keep(S.category_payloads(compacted), "categories")
    products_go = F.lit(cat_payload.isEmpty())
    all_matches = keep(S.match_shop(compacted, shop, keep=["tipo"]), "matches")
    sendable, matches = compacted.where(products_go), all_matches.where(products_go)
    shop_rows = keep(shop.join(matches.select(F.col("shop_id").alias("id")).distinct(), "id", "left_semi"), "shop")

    if cfg.safe:
        if lines is None or categories is None or stock is None:
            raise ValueError("safe mode builds creates from the full catalogue: pass lines, categories and stock")
        creates = S.safe_create_payloads(sendable, shop, products, lines, categories, stock, prices, cfg)
    else:
        creates = S.backfill_products(sendable, shop, products, prices, matches)
    creates = keep(creates, "creates")
    has_creates = creates.select(F.count(F.lit(1)) > 0).scalar()

    patches = [(S.product_patches(sendable, shop_rows, matches),
                ["name", "ean", "short_description", "low_stock_amount", "category_id"]),
               (S.price_patches(sendable, shop_rows, matches), ["regular_price"]),
               (S.stock_patches(sendable, shop_rows, cfg.store, matches), ["stock_quantity"])]
    patched = keep(reduce(DataFrame.unionByName, [
        p.select("id", F.col("id").alias("id_event"), "shop_id", "changed", F.to_json(F.struct(*fields)).alias("fields"))
        for p, fields in patches]), "patches")
    noop = S.drop_noop_patches(patched)
    updates = patched.filter(F.size("changed") > 0)

    created_skus = creates.select(F.col("sku").alias("_csku")).distinct()
    ev = (all_matches.join(noop.select("id", F.col("sent").alias("patch_sent")), "id", "left")
          .join(created_skus, F.col("sku") == F.col("_csku"), "left"))
    is_create = F.col("action") == "create"
    is_update = F.col("action") == "update"
    patch_sent = F.coalesce(F.col("patch_sent"), F.lit(False))
    if cfg.safe:
        send_product = (is_create & F.col("_csku").isNotNull()) | (is_update & patch_sent)
    else:
        ev = ev.join(creates.select(F.col("id").alias("_fid")), F.col("id") == F.col("_fid"), "left")
        send_product = F.when(has_creates, is_create & F.col("_fid").isNotNull()).otherwise(is_update & patch_sent)
    product_events = ev.select("id", "tipo", F.lit("product").alias("route"), "sku", "action",
                               (products_go & F.coalesce(send_product, F.lit(False))).alias("sent"),
                               products_go.alias("acknowledged"))
    named = cat_payload.select(F.col("id").alias("_cid"))
    category_events = compacted.where(F.col("tipo") == OB.CATEGORY_TYPE).withColumn("fecha_actualizacion_stock", F.lit(None))
    category_events = OB.route_events(category_events).join(named, F.col("id") == F.col("_cid"), "left").select(
        "id", "tipo", "route", "sku", F.lit("category").alias("action"), F.col("_cid").isNotNull().alias("sent"),
        (F.lit(cfg.safe) | F.col("_cid").isNotNull()).alias("acknowledged"))
    events = keep(product_events.unionByName(category_events), "events")

    acked_rows = compacted.join(events.filter("acknowledged").select("id"), "id", "left_semi")
    if cfg.safe:
        removed = OB.purge_outbox_bounded(outbox, acked_rows, bounded, OB.SYNC_TYPES)
        send_creates = creates
    else:
        removed = OB.purge_outbox(outbox, acked_rows, bounded).unionByName(
            OB.purge_outbox(outbox, acked_rows, bounded, [OB.CATEGORY_TYPE])).distinct()
        send_creates = creates.join(events.filter("sent").select("id"), "id", "left_semi")
    send_updates = updates.join(events.filter("sent").select("id"), "id", "left_semi")
    return CyclePlan(events, cat_payload, send_creates, send_updates, removed)


def plan_sync(outbox: DataFrame, shop: DataFrame, products: DataFrame, prices: DataFrame,
              cfg: SyncConfig = SyncConfig(), **dims) -> DataFrame:
    """The event table of one cycle: what is sent and what is acknowledged."""
    return plan_cycle(outbox, shop, products, prices, cfg, **dims).events


def sent_objects(plan: CyclePlan) -> DataFrame:
    """The product objects a cycle sends, in the shop's own form."""
    creates = plan.creates.withColumnsRenamed({"id": "event_id"}).withColumns(
        {"action": F.lit("create"), "shop_id": F.lit(None).cast("bigint")})
    skus = plan.events.select("id", "sku")
    updates = plan.updates.select("id", "shop_id", "changed", F.from_json("fields", PATCH_FIELDS).alias("f")).select(
        "id", "shop_id", "changed", "f.*").join(skus, "id")
    return requests.whole_products(creates, "event_id").unionByName(requests.changed_products(updates))


def shop_after(spark: SparkSession, plan: CyclePlan, shop: DataFrame) -> DataFrame:
    """Shop rows the cycle changes: patched fields on listed products and the
    created products (new ids after the shop's largest id)."""
    from storebridge.functions.numbering import number_rows
    last = shop.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    created = (plan.creates.select("sku", "name", "stock_quantity", "regular_price", "short_description",
                                   "low_stock_amount", "ean", "category_id").dropDuplicates(["sku"]))
    created = number_rows(created, ["sku"], last + 1, "id")
    created_rows = created.select(
        "id", "sku", "name", F.col("stock_quantity").cast("decimal(15,4)"),
        F.col("regular_price").cast("decimal(18,2)"), "short_description",
        F.col("low_stock_amount").cast("decimal(15,4)"), "ean",
        F.when(F.col("category_id").isNotNull(), F.array(F.struct(F.col("category_id").alias("id"))))
        .otherwise(F.array().cast("array<struct<id:int>>")).alias("categories"),
        F.array().cast("array<struct<id:bigint,key:string,value:string>>").alias("meta_data"))
    fields = plan.updates.select(
        F.col("shop_id").alias("id"), "changed", "id_event",
        F.from_json("fields", PATCH_FIELDS).alias("f"))
    per_shop = fields.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("id_event", "changed", "f"))).alias("ps"))

    def take(name: str):
        hit = F.filter("ps", lambda p: F.array_contains(p["changed"], name))
        return F.when(F.size(hit) > 0, F.element_at(hit, -1)["f"][name]).otherwise(F.col(name)).alias(name)

    cat_hit = F.filter("ps", lambda p: F.array_contains(p["changed"], "category_id"))
    new_cat = F.array(F.struct(F.element_at(cat_hit, -1)["f"]["category_id"].alias("id")))
    patched = shop.join(per_shop, "id").select(
        "id", "sku", take("name"), take("stock_quantity"), take("regular_price"), take("short_description"),
        take("low_stock_amount"), take("ean"),
        F.when(F.size(cat_hit) > 0, F.array_union("categories", new_cat)).otherwise(F.col("categories"))
        .alias("categories"), "meta_data")
    return patched.unionByName(created_rows)


class SyncState:
    """Outbox and shop as a cycle sees them, kept as logs beside the read-only inputs.

    Removed outbox ids, changed shop rows and the categories after each cycle are
    written under the cycle's number, so a cycle costs what it changes, not the
    table sizes.  ``cycles`` is the last number applied; what lies beyond it is
    left over from a run that broke off, is not read, and is replaced when the
    cycle is applied again.

    With ``start``, only what was written from that cycle on is read.  ``outbox`` then holds
    what was left before it, and ``fold`` has carried all other changes there, so the
    state of a long-running stream costs no more to read than that of a new one.
    """

    def __init__(self, spark: SparkSession, folder: str, outbox: DataFrame, shop: DataFrame, categories: DataFrame,
                 start: int | None = None):
        self.spark, self.folder, self.start = spark, folder.rstrip("/"), start or 0
        self.base_outbox, self.base_shop, self.base_categories = outbox, shop, categories
        self.cycles = self.start
        if start is None and path_exists(spark, f"{self.folder}/categories"):  # continue after the last cycle
            self.cycles = spark.read.schema("cycle bigint").parquet(f"{self.folder}/categories").agg(
                F.coalesce(F.max("cycle"), F.lit(0))).first()[0]

    def _read(self, name: str, schema: str) -> DataFrame:
        path, schema = f"{self.folder}/{name}", f"{schema}, cycle bigint"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema).where(F.lit(False))  # known to be empty: joins with it cost nothing
        return self.spark.read.schema(schema).parquet(path).where(F.col("cycle").between(self.start, self.cycles))

    def _write(self, rows: DataFrame, name: str, cycle: int | None = None) -> None:
        number = self.cycles if cycle is None else cycle
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/cycle={number}")

    @property
    def categories(self) -> DataFrame:
        """The categories with the shop ids given so far."""
        written = self._read("categories", ", ".join(f"{n} {t}" for n, t in self.base_categories.dtypes))
        last = written.agg(F.max("cycle")).first()[0]
        return self.base_categories if last is None else written.where(F.col("cycle") == last).drop("cycle")

    def outbox(self) -> DataFrame:
        return OB.remove_ids(self.base_outbox, self._read("removed", "id bigint"))

    def changed_products(self) -> DataFrame:
        """The shop rows that cycles changed, each as it is now."""
        schema = ", ".join(f"{n} {t}" for n, t in self.base_shop.dtypes)
        changes = self._read("shop_changes", schema)
        latest = changes.groupBy("id").agg(F.max("cycle").alias("cycle"))
        return changes.join(latest, ["id", "cycle"], "left_semi").drop("cycle")

    def shop(self) -> DataFrame:
        current = self.changed_products()
        return self.base_shop.join(current.select("id"), "id", "left_anti").unionByName(current)

    def fold(self, cycle: int) -> None:
        """Carry the changed products and the categories to ``cycle``, where a later state can start."""
        self._write(self.changed_products(), "shop_changes", cycle)
        self._write(self.categories, "categories", cycle)

    def apply(self, plan: CyclePlan) -> None:
        """Record a cycle whose requests the shop accepted."""
        shop_rows, categories = shop_after(self.spark, plan, self.shop()), self.categories
        self.cycles += 1
        self._write(shop_rows, "shop_changes")
        self._write(plan.removed, "removed")
        upserts = plan.categories.groupBy(F.col("cod_cat_local").alias("codcat")).agg(F.min("shop_id").alias("sid"))
        top = categories.select(F.coalesce(F.max("woocommerce_id"), F.lit(0))).scalar()
        from storebridge.functions.numbering import number_rows
        ids = number_rows(upserts, ["codcat"], top + 1, "_new").select(
            "codcat", F.coalesce("sid", "_new").cast("int").alias("reply_id"))
        cats = (categories.join(ids, "codcat", "left")
                .withColumn("woocommerce_id", F.coalesce("reply_id", "woocommerce_id")).drop("reply_id"))
        self._write(cats, "categories")


def sync_convergence(spark: SparkSession, tables, folder: str, cfg: SyncConfig = SyncConfig(),
                     max_cycles: int = 200) -> DataFrame:
    """Run cycles against an evolving shop snapshot until no pending product or
    category event remains (or a cycle acknowledges nothing); one report row
    per cycle.

    With ``compact_limit=None`` a cycle takes the latest event of every pending
    group at once, so the number of cycles stays small however large the
    outbox is; with a limit it follows the shop's request size.
    """
    state = SyncState(spark, folder, tables.sync_outbox, tables.shop_products,
                      current_categories(tables.web_categories))
    dims = dict(lines=tables.product_lines, categories=tables.web_categories, stock=tables.erp_stock) \
        if cfg.safe else {}
    report = []
    for n in range(1, max_cycles + 1):
        plan = plan_cycle(state.outbox(), state.shop(), tables.erp_products, tables.erp_prices, cfg,
                          scratch=f"{folder}/plan", **dims)
        counts = plan.events.agg(F.count(F.lit(1)).alias("events"), F.count_if("sent").alias("sent"),
                                 F.count_if("acknowledged").alias("acknowledged")).first()
        if counts["acknowledged"]:
            state.apply(plan)
        pending = OB.route_events(state.outbox()).count()
        report.append((n, counts["events"], counts["sent"], counts["acknowledged"], pending))
        if pending == 0 or counts["acknowledged"] == 0:
            break
    else:
        raise RuntimeError(f"{pending} events are still pending after {max_cycles} cycles")
    return spark.createDataFrame(report, "cycle int, events long, sent long, acknowledged long, pending_after long")
