"""Explicit schemas of every table and payload the jobs read.

Tables are always read with these schemas, never inferred, so a landed file
with a drifting type fails fast instead of silently changing a result.
"""



ERP_PRODUCTS = (
    "coditm string, snapshot_date date, desitm string, unidad string, codean string, codmar string, "
    "codlin string, stockmin decimal(15,4), activo int, costoact decimal(18,2), ubicacion string")

ERP_PRICES = (
    "coditm string, snapshot_date date, unidadvta string, tipounidad int, pventa decimal(18,2)")

ERP_STOCK = (
    "codtda string, coditm string, snapshot_date date, stock decimal(15,4)")

PRODUCT_LINES = ("codlin string, codcat int")

WEB_CATEGORIES = (
    "codcat int, snapshot_date date, descat string, activo int, woocommerce_id int")

EXCHANGE_RATES = (
    "fecha date, paralelo decimal(10,4), oficial decimal(10,4)")

SYNC_OUTBOX = (
    "id bigint, tipo tinyint, crud string, fecha_transaccion timestamp_ntz, codigo_item string, "
    "codigo_tienda string, stock decimal(15,4), infojson string, id_venta bigint, id_proforma bigint, "
    "ecommerce_status tinyint, fecha_actualizacion_stock timestamp_ntz")

WEBHOOK_DELIVERIES = (
    "delivery_id string, webhook_id string, topic string, resource string, event string, "
    "signature string, content_type string, body string, received_at timestamp_ntz")

META_ENTRY = "struct<id:bigint,key:string,value:string>"

SHOP_PRODUCTS = (
    "id bigint, sku string, name string, stock_quantity decimal(15,4), regular_price decimal(18,2), "
    "short_description string, low_stock_amount decimal(15,4), ean string, "
    f"categories array<struct<id:int>>, meta_data array<{META_ENTRY}>")

ERP_SALES = (
    "negr bigint, fechapro timestamp_ntz, codtda string, codclt string, vventa decimal(18,2), "
    "vigv decimal(18,2), pventa decimal(18,2)")

ERP_PROFORMAS = (
    "negr bigint, fecha timestamp_ntz, codtda string, codclt string, vventa decimal(18,2), "
    "vigv decimal(18,2), pventa decimal(18,2), tasaigv decimal(5,2), moneda string, "
    "tcambio decimal(10,4), observ string, codpago string, usuario string, status string, "
    "codcondi string, fechapro timestamp_ntz, nombrefac string, negrfac string")

ERP_PROFORMA_LINES = (
    "codtda string, coditm string, unidad string, cantidad decimal(15,4), pventatot decimal(18,2), "
    "cantegr decimal(15,4), unidadegr string, status string, tasaigv decimal(5,2), negr bigint")

SHOP_REPLIES = (
    "request_id bigint, sync string, sent_at timestamp_ntz, replied_at timestamp_ntz, sent_create array<string>, "
    "sent_update array<string>, created array<struct<id:bigint,sku:string>>, updated array<struct<id:bigint,sku:string>>")

CATEGORY_REPLIES = (
    "reply_id bigint, replied_at timestamp_ntz, cod_cat_local int, id int, name string, status string, error string")

OLD_OUTBOX = (
    "id bigint, tipo string, fecha_transaccion timestamp_ntz, id_venta bigint, fecha_actualizacion_stock timestamp_ntz")

TABLES = {
    "erp_products": ERP_PRODUCTS,
    "erp_prices": ERP_PRICES,
    "erp_stock": ERP_STOCK,
    "product_lines": PRODUCT_LINES,
    "web_categories": WEB_CATEGORIES,
    "exchange_rates": EXCHANGE_RATES,
    "sync_outbox": SYNC_OUTBOX,
    "webhook_deliveries": WEBHOOK_DELIVERIES,
    "shop_products": SHOP_PRODUCTS,
    "erp_sales": ERP_SALES,
    "erp_proformas": ERP_PROFORMAS,
    "erp_proforma_lines": ERP_PROFORMA_LINES,
    "shop_replies": SHOP_REPLIES,
    "category_replies": CATEGORY_REPLIES,
    "old_outbox": OLD_OUTBOX,
}

# Shop landing pages (REST reads saved as JSON lines).
SHOP_CATEGORIES = ("id bigint, name string, slug string, parent bigint, count bigint")
SHOP_CUSTOMERS = (
    "id bigint, email string, first_name string, last_name string, username string")
SHOP_WEBHOOKS = (
    "id bigint, name string, status string, topic string, delivery_url string")
SHOP_ORDERS = (
    "id bigint, status string, date_created string, total string, "
    "billing struct<first_name:string,last_name:string,company:string>")

OUTBOX_OUT_COLUMNS = ["id", "tipo", "crud", "codigo_item", "codigo_tienda", "stock", "infojson",
                      "fecha_transaccion", "fecha_actualizacion_stock"]


def columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat DDL column list."""
    import re
    parts = re.split(r",\s*(?![^()<>]*[)>])", ddl)
    return [tuple(p.strip().split(" ", 1)) for p in parts]
