"""Ready jobs over a folder of landed tables, one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.llm import exact_copies as copies
from storebridge.llm import mixing, pages, personal_data, quality, toxicity
from storebridge.llm.lexical_search import ranked
from storebridge.llm.near_duplicates import near_duplicates
from storebridge.llm.neighbours import nearest
from storebridge.llm.packing import plan
from storebridge.llm.secrets import listed_secrets
from storebridge.llm.tables import read


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document.  A quarter of the ids, by checksum, is held out
    of training so that the scores can be judged there."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "toxic")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return quality.judge(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "reasons")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read(spark, sf_dir, "documents"), width=3, percent=85)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal texts but for white space."""
    return copies.exact_copies(read(spark, sf_dir, "documents"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"), k=20)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, as counts, a digest and a list of places."""
    return listed_secrets(read(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    pieces, places = plan(read(spark, sf_dir, "documents"))
    # The checksum is taken before the join, so that tokens are read but not moved.
    return pieces.select("key", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).join(
        places, "key").drop("key")


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = read(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract(read(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_domains(labels: DataFrame) -> DataFrame:
    """Labelled documents with their domain: good or poor text."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to take every document so that nine tenths of the tokens are good text."""
    return mixing.fit_rates(read(spark, sf_dir, "documents"), quality_domains(read(spark, sf_dir, "labels")),
                            {"good": 0.9, "poor": 0.1})


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, as counts, a digest and a list of places."""
    docs = read(spark, sf_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
