"""What the shop should show for each ERP product, and how the shop differs.

Every product-side input is reduced to one row per SKU by an aggregation
keyed on the SKU, so the joins that assemble a payload are co-partitioned
sort-merge or hash joins with no extra exchange; the fixed-size line and
category dimensions are left to Spark's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.config import SyncConfig
from storebridge.functions.text import sku_key, strip_ws, trim_spaces
from storebridge.operators.pricing import BEST_PRICE_FULL_SQL, best_price_full
from storebridge.operators.snapshots import (current_categories, current_products, lines_by_code,
                                             stock_in_store)
from storebridge.sources.tables import current_rows

CATALOG_COLUMNS = ["sku", "action", "shop_id", "name", "stock_quantity", "regular_price", "status",
                   "short_description", "low_stock_amount", "category_id", "ean"]

PRODUCT_DETAILS_SQL = """
WITH p AS (SELECT * FROM erp_products WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_products)),
     c AS (SELECT * FROM web_categories WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_categories))
SELECT trim(p.coditm) AS coditm, trim(p.desitm) AS desitm, trim(p.unidad) AS unidad, trim(p.codean) AS codean,
       trim(p.codmar) AS codmar, trim(p.codlin) AS codlin, p.stockmin, p.activo, l.codcat,
       c.woocommerce_id AS woocommerce_id_cat
FROM p LEFT JOIN product_lines l ON rtrim(p.codlin) = rtrim(l.codlin)
       LEFT JOIN c ON c.codcat = l.codcat
"""

SKU_MAP_SQL = """
WITH p AS (SELECT DISTINCT trim(coditm) AS coditm FROM erp_products
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_products)),
     s AS (SELECT * FROM (SELECT *, trim(sku) AS t, row_number() OVER (PARTITION BY trim(sku) ORDER BY id) AS rn
                          FROM shop_products WHERE sku IS NOT NULL AND trim(sku) <> '') WHERE rn = 1)
SELECT p.coditm, s.id, s.name, s.t AS sku, s.stock_quantity, s.regular_price, trim(s.ean) AS ean
FROM p LEFT JOIN s ON s.t = p.coditm
"""

FULL_CATALOG_SQL = """
WITH p AS (SELECT * FROM erp_products WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_products)),
     c AS (SELECT * FROM web_categories WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_categories)),
     st AS (SELECT trim(coditm) AS sku, max(stock) AS stock FROM erp_stock
            WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_stock) AND trim(codtda) = '01' GROUP BY 1),
     s AS (SELECT * FROM (SELECT *, trim(sku) AS t, row_number() OVER (PARTITION BY trim(sku) ORDER BY id) AS rn
                          FROM shop_products WHERE sku IS NOT NULL AND trim(sku) <> '') WHERE rn = 1),
     bp AS ({best_price_full})
SELECT trim(p.coditm) AS sku, CASE WHEN s.id IS NULL THEN 'create' ELSE 'update' END AS action, s.id AS shop_id,
       coalesce(trim(p.desitm), 'Producto ' || trim(p.coditm)) AS name,
       CAST(coalesce(st.stock, 0) AS DECIMAL(15,4)) AS stock_quantity,
       CAST(coalesce(bp.precio, 0) AS DECIMAL(18,2)) AS regular_price,
       CASE WHEN coalesce(bp.precio, 0) = 0 THEN 'pending' ELSE 'publish' END AS status,
       coalesce(trim(p.unidad), '') AS short_description,
       CASE WHEN p.stockmin = 0 THEN NULL ELSE p.stockmin END AS low_stock_amount,
       CASE WHEN c.woocommerce_id = 0 THEN NULL ELSE c.woocommerce_id END AS category_id,
       coalesce(trim(p.codean), '') AS ean
FROM p LEFT JOIN product_lines l ON rtrim(p.codlin) = rtrim(l.codlin)
       LEFT JOIN c ON c.codcat = l.codcat
       LEFT JOIN s ON s.t = trim(p.coditm)
       LEFT JOIN st ON st.sku = trim(p.coditm)
       LEFT JOIN bp ON bp.coditm = trim(p.coditm)
""".replace("{best_price_full}", BEST_PRICE_FULL_SQL)


CURRENT_SKUS_SQL = """SELECT DISTINCT trim(coditm) AS sku FROM erp_products
WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_products)"""

SHOP_ONLY_PRODUCTS_SQL = """
SELECT id, sku, CASE WHEN nullif(trim(sku), '') IS NULL THEN 'no_sku' ELSE 'unknown_sku' END AS reason
FROM shop_products WHERE nullif(trim(sku), '') IS NULL OR trim(sku) NOT IN ({skus})
""".replace("{skus}", CURRENT_SKUS_SQL)

DUPLICATE_SHOP_SKUS_SQL = """
SELECT trim(sku) AS sku, count(*) AS n, list_sort(list(id)) AS ids FROM shop_products
WHERE nullif(trim(sku), '') IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

CATALOG_PAGES_SQL = """
SELECT count(*) AS n_skus, CAST(ceil(count(*) / 50) AS BIGINT) AS pages FROM ({skus})
""".replace("{skus}", CURRENT_SKUS_SQL)

SKU_PAGE_SQL = """
SELECT sku AS coditm, pos FROM (
  SELECT sku, row_number() OVER (ORDER BY CAST(sku AS DECIMAL(38,0)), sku) AS pos FROM ({skus}))
WHERE pos BETWEEN 1 AND 50
""".replace("{skus}", CURRENT_SKUS_SQL)

SHOP_LISTING_SQL = """
SELECT id, name, sku, short_description, regular_price AS price, stock_quantity, categories FROM shop_products
"""

SCAN_ERP_SQL = """
SELECT trim(codtda) AS codtda, trim(coditm) AS coditm, stock FROM erp_stock
WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_stock) AND trim(codtda) = '01'
  AND trim(coditm) IN (SELECT trim(sku) FROM shop_products WHERE nullif(trim(sku), '') IS NOT NULL)
"""


def product_details(products: DataFrame, lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products with their line's category and that category's shop id; orphans kept."""
    prod = current_products(products)
    lines_k = lines_by_code(lines)
    cats = current_categories(categories).select("codcat", F.col("woocommerce_id").alias("woocommerce_id_cat"))
    joined = (prod.join(lines_k, F.rtrim(prod["codlin"]) == lines_k["line_key"], "left")
              .join(cats, "codcat", "left"))
    return joined.select(
        F.col("sku").alias("coditm"), trim_spaces("desitm").alias("desitm"), trim_spaces("unidad").alias("unidad"),
        trim_spaces("codean").alias("codean"), trim_spaces("codmar").alias("codmar"),
        trim_spaces("codlin").alias("codlin"), "stockmin", "activo", "codcat", "woocommerce_id_cat")


def shop_by_sku(shop: DataFrame) -> DataFrame:
    """The shop product each trimmed SKU points to: the smallest id when several share it."""
    keyed = shop.withColumn("t", sku_key("sku")).filter(F.col("t").isNotNull())
    best = F.min(F.struct("id", "name", "stock_quantity", "regular_price", "ean")).alias("s")
    return keyed.groupBy("t").agg(best).select(
        F.col("t").alias("sku"), F.col("s.id").alias("id"), F.col("s.name").alias("name"),
        F.col("s.stock_quantity").alias("stock_quantity"), F.col("s.regular_price").alias("regular_price"),
        strip_ws("s.ean").alias("ean"))


def sku_map(products: DataFrame, shop: DataFrame) -> DataFrame:
    """Every current ERP SKU with its shop product, or nulls when the shop does not list it."""
    skus = current_products(products).select(F.col("sku").alias("coditm"))
    listed = shop_by_sku(shop).withColumnRenamed("sku", "shop_sku")
    return (skus.join(listed, skus["coditm"] == listed["shop_sku"], "left")
            .select("coditm", "id", "name", F.col("shop_sku").alias("sku"), "stock_quantity",
                    "regular_price", "ean"))


def product_payloads(fields: DataFrame) -> DataFrame:
    """Shop product payload from raw fields, with the sync's defaults.

    Input columns: sku, name, stock, price, stockmin, unit, category, ean
    (any may be null).  A missing name becomes 'Producto <sku>', stock and
    price become 0, a stock minimum of 0 is no minimum, the unit is the short
    description, a category id of 0 is no category, and a zero price publishes
    the product as 'pending'.  The ERP active flag is not sent.
    """
    regular_price = F.coalesce(F.col("price"), F.lit(0)).cast("decimal(18,2)")
    return fields.select(
        "*",
        F.coalesce(F.col("name"), F.concat(F.lit("Producto "), F.col("sku"))).alias("_name"),
        F.coalesce(F.col("stock"), F.lit(0)).cast("decimal(15,4)").alias("stock_quantity"),
        regular_price.alias("regular_price"),
        F.when(regular_price == 0, "pending").otherwise("publish").alias("status"),
        F.coalesce(F.col("unit"), F.lit("")).alias("short_description"),
        F.when(F.col("stockmin") != 0, F.col("stockmin")).cast("decimal(15,4)").alias("low_stock_amount"),
        F.when(F.col("category") != 0, F.col("category")).cast("int").alias("category_id"),
        F.coalesce(F.col("ean"), F.lit("")).alias("_ean"),
    ).drop("name", "stock", "price", "stockmin", "unit", "category", "ean").withColumnRenamed(
        "_name", "name").withColumnRenamed("_ean", "ean")


def full_catalog(products: DataFrame, lines: DataFrame, categories: DataFrame, stock: DataFrame,
                 prices: DataFrame, shop: DataFrame, cfg: SyncConfig = SyncConfig(),
                 only_skus: DataFrame | None = None) -> DataFrame:
    """The complete shop payload of every current ERP product, as create or update.

    No diffing: every field is sent.  ``only_skus`` (column ``sku``) restricts
    the work to a SKU set before any join, as the incremental sync needs.
    """
    def restrict(df: DataFrame, key: str) -> DataFrame:
        if only_skus is None:
            return df
        return df.join(only_skus.select(F.col("sku").alias(key)).distinct(), key, "left_semi")

    details = restrict(product_details(products, lines, categories).withColumnRenamed("coditm", "sku"), "sku")
    shop_ids = restrict(shop_by_sku(shop).select("sku", F.col("id").alias("shop_id")), "sku")
    stock_s = restrict(stock_in_store(stock, cfg.store), "sku")
    price = restrict(best_price_full(prices, products).withColumnRenamed("coditm", "sku"), "sku")
    j = (details.join(shop_ids, "sku", "left").join(stock_s, "sku", "left").join(price, "sku", "left"))
    fields = j.select("sku", "shop_id", F.col("desitm").alias("name"), "stock", F.col("precio").alias("price"),
                      "stockmin", F.col("unidad").alias("unit"), F.col("woocommerce_id_cat").alias("category"),
                      F.col("codean").alias("ean"))
    return product_payloads(fields).select(
        "sku", F.when(F.col("shop_id").isNotNull(), "update").otherwise("create").alias("action"), "shop_id",
        "name", "stock_quantity", "regular_price", "status", "short_description", "low_stock_amount",
        "category_id", "ean")


BATCH_REQUESTS_SQL = """
SELECT sku, CAST(ceil(row_number() OVER (ORDER BY CAST(sku AS DECIMAL(38,0)), sku) / 50) AS INTEGER) AS request_no,
       action FROM ({catalog})
"""

CATALOG_DRIFT_SQL = """
WITH c AS ({catalog})
SELECT c.sku, c.shop_id,
       c.name IS DISTINCT FROM s.name AS name_differs,
       c.stock_quantity IS DISTINCT FROM s.stock_quantity AS stock_differs,
       c.regular_price IS DISTINCT FROM s.regular_price AS price_differs,
       c.short_description IS DISTINCT FROM s.short_description AS unit_differs,
       c.low_stock_amount IS DISTINCT FROM s.low_stock_amount AS min_differs,
       c.ean IS DISTINCT FROM s.ean AS ean_differs,
       c.category_id IS NOT NULL AND NOT coalesce(list_contains(list_transform(s.categories, lambda x: x.id), c.category_id), false)
         AS category_differs
FROM c JOIN shop_products s ON s.id = c.shop_id WHERE c.action = 'update'
"""


def _with_in_sync(sql: str) -> str:
    flags = ["name_differs", "stock_differs", "price_differs", "unit_differs", "min_differs", "ean_differs",
             "category_differs"]
    return f"SELECT *, NOT ({' OR '.join(flags)}) AS in_sync FROM ({sql})"


def catalog_drift(catalog: DataFrame, shop: DataFrame) -> DataFrame:
    """For each listed SKU, which shop fields disagree with what the ERP would send."""
    s = shop.select(F.col("id").alias("shop_id"), F.col("name").alias("s_name"),
                    F.col("stock_quantity").alias("s_stock"), F.col("regular_price").alias("s_price"),
                    F.col("short_description").alias("s_unit"), F.col("low_stock_amount").alias("s_min"),
                    F.col("ean").alias("s_ean"), F.col("categories").alias("s_cats"))
    j = catalog.filter(F.col("action") == "update").join(s, "shop_id")

    def differs(a: str, b: str):
        return ~F.col(a).eqNullSafe(F.col(b))

    flags = {
        "name_differs": differs("name", "s_name"),
        "stock_differs": differs("stock_quantity", "s_stock"),
        "price_differs": differs("regular_price", "s_price"),
        "unit_differs": differs("short_description", "s_unit"),
        "min_differs": differs("low_stock_amount", "s_min"),
        "ean_differs": differs("ean", "s_ean"),
        "category_differs": F.col("category_id").isNotNull()
        & ~F.coalesce(F.exists("s_cats", lambda c: c["id"] == F.col("category_id")), F.lit(False)),
    }
    in_sync = ~F.greatest(*[c.cast("int") for c in flags.values()]).cast("boolean")
    return j.select("sku", "shop_id", *[c.alias(n) for n, c in flags.items()], in_sync.alias("in_sync"))


def set_ean(shop: DataFrame, products: DataFrame) -> DataFrame:
    """Write each listed product's ERP barcode into its shop metadata entry ``_alg_ean``.

    The first ``_alg_ean`` entry gets the value; without one, an entry with id
    269384 (the shop's barcode field) is appended.  Entry order is kept.
    """
    prod = current_products(products).select("sku", F.coalesce(strip_ws("codean"), F.lit("")).alias("new_ean"))
    listed = shop.withColumn("sku_t", sku_key("sku")).join(prod, F.col("sku_t") == prod["sku"])
    keys = F.transform("meta_data", lambda m: m["key"])
    first = F.array_position(keys, "_alg_ean")
    replaced = F.transform("meta_data", lambda m, i: F.when(
        i + 1 == first, F.struct(m["id"].alias("id"), m["key"].alias("key"), F.col("new_ean").alias("value")))
        .otherwise(m))
    appended = F.array_append("meta_data", F.struct(F.lit(269384).cast("bigint").alias("id"),
                                                    F.lit("_alg_ean").alias("key"),
                                                    F.col("new_ean").alias("value")))
    return listed.select(shop["id"], F.when(first > 0, replaced).otherwise(appended).alias("meta_data"))


def shop_only_products(shop: DataFrame, products: DataFrame) -> DataFrame:
    """Shop products no current ERP product backs: no SKU at all, or an unknown one."""
    skus = current_products(products).select("sku")
    keyed = shop.withColumn("sku_t", sku_key("sku"))
    orphans = keyed.join(skus, keyed["sku_t"] == skus["sku"], "left_anti")
    return orphans.select("id", "sku", F.when(F.col("sku_t").isNull(), "no_sku").otherwise("unknown_sku")
                          .alias("reason"))


def duplicate_shop_skus(shop: DataFrame) -> DataFrame:
    """SKUs that two or more shop products carry, with their ids ascending."""
    keyed = shop.select(sku_key("sku").alias("sku"), "id").filter(F.col("sku").isNotNull())
    return (keyed.groupBy("sku").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
            .filter(F.col("n") >= 2))


def current_skus(products: DataFrame) -> DataFrame:
    """Distinct current SKUs with their numeric value, for ordering."""
    return (current_rows(products).select(strip_ws("coditm").alias("coditm")).distinct()
            .withColumn("num", F.col("coditm").try_cast("decimal(38,0)")))


def catalog_pages(products: DataFrame, size: int = 50) -> DataFrame:
    """Number of current SKUs and the pages of ``size`` they fill."""
    n = current_rows(products).agg(F.countDistinct(strip_ws("coditm")).alias("n_skus"))
    return n.select("n_skus", F.ceil(F.col("n_skus") / F.lit(size)).cast("bigint").alias("pages"))


def sku_page(products: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """One page of SKUs in ascending numeric order, pages counted from 1."""
    from storebridge.functions.numbering import number_rows
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    numbered = number_rows(current_skus(products), [F.col("num"), F.col("coditm")], 1, "pos")
    lo, hi = (page - 1) * size + 1, page * size
    return numbered.filter(F.col("pos").between(lo, hi)).select("coditm", "pos")


BATCH_REQUESTS_SQL = BATCH_REQUESTS_SQL.replace("{catalog}", FULL_CATALOG_SQL)
CATALOG_DRIFT_SQL = _with_in_sync(CATALOG_DRIFT_SQL.replace("{catalog}", FULL_CATALOG_SQL))
