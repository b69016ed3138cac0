"""Merging listing pages that were read while products moved.  The pages are made up."""

from storebridge.sources.shop import merge_pages, missing_pages


def test_the_highest_page_counts_and_gaps_are_listed(spark):
    rows = [(2, 10, "a", 5), (3, 10, "a", 6), (3, 11, None, 1), (7, 12, "c", None), (7, 10, "a2", 7), (250_000, 13, "d", 1)]
    pages = spark.createDataFrame([*rows, *rows[1:3]], "page int, id long, sku string, stock_quantity int")
    for order in (pages, pages.orderBy("id"), pages.repartition(3)):
        assert sorted(map(tuple, merge_pages(order).select("id", "page", "sku", "stock_quantity").collect())) == [
            (10, 7, "a2", 7), (11, 3, None, 1), (12, 7, "c", None), (13, 250_000, "d", 1)]
        assert sorted(map(tuple, missing_pages(order).collect())) == [(1, 1), (4, 6), (8, 249_999)]
    assert merge_pages(pages.limit(0)).count() == missing_pages(pages.limit(0)).count() == 0
