"""From raw documents to packed training sequences, in five stages.

Each stage takes all that its predecessor kept.  Stages up to the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.llm import mixing, toxicity
from storebridge.llm.jobs import quality_domains
from storebridge.llm.near_duplicates import near_duplicates
from storebridge.llm.packing import pack
from storebridge.llm.secrets import redacted
from storebridge.llm.tables import fixed, read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold of their language."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five words, 0.8)."""
    gone = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redacted(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that nine tenths of the tokens are good text; none is lost."""
    rates = mixing.fit_rates(docs, quality_domains(read(spark, sf_dir, "labels")), {"good": 0.9, "poor": 0.1})
    return mixing.repeated(docs, rates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2,048."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again for the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = fixed(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
