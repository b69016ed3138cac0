"""Finding the ERP product behind a shop product that lost its SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.functions.text import WHITE_SPACE_CHARS, sku_key
from storebridge.operators.catalog import shop_only_products, sku_map
from storebridge.operators.snapshots import current_products
from storebridge.session import materialize

RELINK_PRODUCTS_SQL = """
WITH cur AS (SELECT trim(coditm) AS sku, min_by(trim(codean), coditm) AS code,
                    lower(regexp_replace(trim(min_by(desitm, coditm)), '\\s+', ' ', 'g')) AS name
             FROM erp_products WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_products) GROUP BY 1),
     lost AS (SELECT id, sku, ean, lower(regexp_replace(trim(name), '\\s+', ' ', 'g')) AS name, meta_data FROM shop_products
              WHERE trim(sku) IS NULL OR trim(sku) NOT IN (SELECT sku FROM cur)),
     free AS (SELECT * FROM cur WHERE sku NOT IN (SELECT trim(sku) FROM shop_products WHERE sku IS NOT NULL)),
     codes AS (SELECT id, trim(ean) AS code FROM lost UNION
               SELECT id, trim(m.value) FROM (SELECT id, unnest(meta_data) AS m FROM lost) WHERE m.key = '_alg_ean'),
     p AS (SELECT DISTINCT c.id, f.sku FROM codes c JOIN free f ON c.code = f.code AND c.code <> ''),
     b AS (SELECT * FROM p WHERE id IN (SELECT id FROM p GROUP BY 1 HAVING count(*) = 1)
                             AND sku IN (SELECT sku FROM p GROUP BY 1 HAVING count(*) = 1)),
     q AS (SELECT l.id, f.sku FROM lost l JOIN free f ON l.name = f.name AND l.name <> ''
           WHERE l.id NOT IN (SELECT id FROM b) AND f.sku NOT IN (SELECT sku FROM b)),
     n AS (SELECT * FROM q WHERE id IN (SELECT id FROM q GROUP BY 1 HAVING count(*) = 1)
                             AND sku IN (SELECT sku FROM q GROUP BY 1 HAVING count(*) = 1)),
     found AS (SELECT *, 'barcode' AS matched_by FROM b UNION ALL SELECT *, 'name' FROM n)
SELECT id, lost.sku AS old_sku, found.sku AS new_sku, matched_by FROM found JOIN lost USING (id)
"""


def _only_partners(products: DataFrame, skus: DataFrame) -> DataFrame:
    """(id, new_sku) of products and SKUs that share a ``mark`` with each other and with
    no one else.

    A SKU has one mark and a product may have several.  Partners are counted per mark
    first, so a mark that very many carry is never expanded into pairs.
    """
    ids = products.groupBy("mark").agg(F.count("*").alias("n_ids"))
    partners = skus.groupBy("mark").agg(F.count("*").alias("n_skus"), F.min("sku").alias("new_sku"))
    met = products.join(partners, "mark").join(ids, "mark")
    # A product that stands alone with one mark may still have partners under another.
    return met.groupBy("id").agg(F.sum("n_skus").alias("all_skus"), F.max("n_ids").alias("rivals"),
                                 F.min("new_sku").alias("new_sku")).filter(
        (F.col("all_skus") == 1) & (F.col("rivals") == 1)).select("id", "new_sku")


def relink_products(shop: DataFrame, products: DataFrame) -> DataFrame:
    """Shop products without a known SKU, linked to the current ERP product they show.

    Only SKUs that no shop product carries can be linked.  A shared barcode
    decides first (the shop keeps barcodes in ``ean`` and in its metadata), then a shared name, with
    case and repeated white space ignored.  What could be linked in two ways is left alone.
    """
    lost = materialize(shop_only_products(shop, products).select("id", F.col("sku").alias("old_sku")).join(
        shop.select("id", "name", "ean", "meta_data"), "id"))
    known = sku_map(products, shop).filter(F.col("id").isNull()).select(F.col("coditm").alias("sku"))
    free = materialize(current_products(products).join(known, "sku", "left_semi").select("sku", "codean", "desitm"))

    own = F.transform(F.filter("meta_data", lambda m: m["key"] == "_alg_ean"), lambda m: m["value"])
    codes = F.array_distinct(F.transform(F.concat(F.array("ean"), F.coalesce(own, F.array().cast("array<string>"))), sku_key))
    with_mark = lambda df: df.filter(F.col("mark").isNotNull())
    by_code = materialize(_only_partners(with_mark(lost.select("id", F.explode(codes).alias("mark"))),
                                         with_mark(free.select("sku", sku_key("codean").alias("mark")))))

    def name(column: str):
        return F.lower(F.regexp_replace(sku_key(column), f"[{WHITE_SPACE_CHARS}]+", " ")).alias("mark")

    by_name = _only_partners(
        with_mark(lost.join(by_code, "id", "left_anti").select("id", name("name"))),
        with_mark(free.join(by_code, F.col("sku") == F.col("new_sku"), "left_anti").select("sku", name("desitm"))))
    links = by_code.withColumn("matched_by", F.lit("barcode")).unionByName(by_name.withColumn("matched_by", F.lit("name")))
    return links.join(lost.select("id", "old_sku"), "id").select("id", "old_sku", "new_sku", "matched_by")
