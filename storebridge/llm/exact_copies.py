"""Groups of documents whose texts are the same but for white space, by sorting content.

Sampled splitters deal the normalised texts into ranges, an external sort inside
each range places equal texts next to each other, and comparing every text in
full with its neighbour finds where one group ends and the next begins.  The
ranges follow the first characters and a fingerprint of a text, so splitters stay
small however long the texts are.

A text with very many copies would fill one range.  A sample finds such texts, and
their copies are dealt over several ranges by document id; the few texts that
lead those parts are then compared once more.  The sample decides only how work is
spread, never which texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storebridge.llm.tables import fixed

HEAD = 32  # characters of a text that order the ranges before its fingerprint
SAMPLED = 100  # sampled rows for each shuffle partition


def normal(text: str | Column) -> Column:
    """The text with every run of white space (blank, tab to carriage return) as
    one blank, null as ''."""
    # A lone blank stays as it is, so only other runs are matched.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def frequent(bodies: DataFrame, width: int) -> DataFrame:
    """Fingerprints of texts whose copies make up more than their share of one of
    ``width`` ranges, and into how many parts to deal them: at most ``width`` rows."""
    size = F.octet_length("body") + 16
    seen = fixed(bodies.groupBy(F.xxhash64("body").alias("mark")).agg(
        F.count("*").alias("copies"), F.sum(size).alias("size")), "copies-sampled")
    share = F.col("size") * width / seen.select(F.sum("size")).scalar()
    return seen.where((F.col("copies") > 1) & (share > 1)).select("mark", F.ceil(2 * share).alias("parts"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group the documents with equal texts.

    Returns a row per row of ``docs``: ``doc_id``; ``keep_id``, the smallest id
    with that text; ``group_size``, the rows with that text; ``kept``, true for one row
    of each group; and ``text_sha256``, the digest of the normalised text.
    Null texts count as empty ones and form one group with them.  Rows that repeat
    an id and its text belong to one group, of which one row is kept.  Further
    columns are ignored, and an empty table gives an empty result.
    """
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text")
    fraction = min(1.0, SAMPLED * width / max(1, texts.count()))
    heavy = frequent(texts.sample(fraction, seed=1).select(normal("text").alias("body")), width)

    rows = (texts.select("doc_id", normal("text").alias("body"))
            .withColumns({"head": F.substring("body", 1, HEAD), "mark": F.xxhash64("body")})
            .join(F.broadcast(heavy), "mark", "left")
            .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0))))
    place = ["head", "mark", "part"]
    ordered = Window.partitionBy(*place).orderBy("body", F.asc_nulls_last("doc_id"))
    before = F.lag("body").over(ordered)
    runs = (rows.repartitionByRange(*place)
            .withColumn("first", before.isNull() | (before != F.col("body")))
            .withColumn("run", F.count_if("first").over(ordered))
            .select("doc_id", "first", "run", *place, F.sha2("body", 256).alias("text_sha256"),
                    F.when(F.col("first") & F.col("parts").isNotNull(), F.col("body")).alias("lead")))
    run = Window.partitionBy(*place, "run")
    found = fixed(runs.select("doc_id", "first", "text_sha256", "lead", F.min("doc_id").over(run).alias("run_id"),
                              F.count("*").over(run).alias("run_size")), "copies-sorted")

    # Texts dealt in parts: one leader a part, three for each range at most.
    leads = found.where(F.col("lead").isNotNull())
    whole = leads.groupBy("lead").agg(F.min("run_id").alias("whole_id"), F.sum("run_size").alias("whole_size"))
    joined = leads.join(whole, "lead").select(F.col("run_id").alias("part_id"), F.col("text_sha256").alias("part_text"),
                                              "whole_id", "whole_size")
    same = F.col("run_id").eqNullSafe(F.col("part_id")) & (F.col("text_sha256") == F.col("part_text"))
    keep = F.coalesce("whole_id", "run_id")
    return found.join(F.broadcast(joined), same, "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("whole_size", "run_size").alias("group_size"),
        (F.col("first") & F.col("doc_id").eqNullSafe(keep)).alias("kept"), "text_sha256")
