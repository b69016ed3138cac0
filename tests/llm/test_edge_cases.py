"""Empty tables, nulls, repeated rows and further columns whose names the operators
use themselves.  All texts are made up."""

import time

import numpy as np
import pytest

import corpus_pipeline
from storebridge.llm import  pages, quality

WORDS = "sun moon river stone bread table lamp door green quick slow bird fish tree road cloud rain snow wind fire".split()
CLASHING = ("rate", "of", "copy_number", "gone", "times", "doc", "leader", "score", "key", "spans")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(9)
    texts = [" ".join(rng.choice(WORDS, int(n))) + "." for n in rng.integers(60, 120, 60)]
    texts = [t + " grumblefoo nastybar" if n % 5 == 0 else t for n, t in enumerate(texts)] + [None, "", texts[1], "one"]
    rows = [(n, t, None if n % 9 == 0 else "en", f"s{n % 3}", len(t or ""), *CLASHING) for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(n, int(n % 2 == 0), int(n % 5 == 0)) for n in range(50)], "doc_id long, quality int, toxic int")


def landed(folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_keeps_clean_documents(spark, docs, labels, tmp_path):
    folder = landed(tmp_path, docs, labels)
    packed = corpus_pipeline.run(spark, folder).select("doc_id").distinct()
    assert {r.doc_id for r in packed.collect()} >= {n for n in range(61) if n % 5 and n != 62}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name


def test_pipeline_takes_empty_tables(spark, docs, labels, tmp_path):
    assert corpus_pipeline.run(spark, landed(tmp_path, docs.limit(0), labels.limit(0))).count() == 0


def test_pipeline_takes_documents_without_labels(spark, docs, labels, tmp_path):
    assert corpus_pipeline.run(spark, landed(tmp_path, docs, labels.limit(0))).select("doc_id").distinct().count() >= 60


def test_quality_limits_follow_exact_quantiles(spark):
    rng = np.random.default_rng(10)
    shares = {name: rng.gamma(2, 2 * step, 6000) for name, (_, step) in quality.SHARES.items()}
    rows = list(zip(["en"] * 6000, ["web"] * 5000 + ["few"] * 1000, [False] * 6000, *(v.tolist() for v in shares.values())))
    measured = spark.createDataFrame(rows, "lang string, source string, base_failed boolean, "
                                     + ", ".join(f"{c} double" for c in shares))
    got = {r.source: r for r in quality.thresholds(measured).collect()}
    for name, values in shares.items():
        low, high = np.quantile(values[:5000], [0.25, 0.75])
        assert got["web"][f"{name}_high"] == pytest.approx(high + 3 * (high - low), rel=0.06)
        assert got["web"][f"{name}_low"] == pytest.approx(low - 3 * (high - low), rel=0.06)
    assert sorted(quality.thresholds(measured.repartition(7)).collect()) == sorted(quality.thresholds(measured).collect())


@pytest.mark.parametrize("html", ["<p>a</p><div class=\"" + "x\" y=\"" * 10_000, "<b>" * 4000 + "</i>" * 100_000, "<a \"" * 50_000])
def test_broken_markup_takes_no_longer(html):
    start = time.process_time()
    pages.Page(html)
    assert time.process_time() - start < 1
