"""The pipeline's stages on odd rows, and jobs whose workers lack the package. All rows are made up for these tests."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = ["The quick brown fox jumps over the lazy dog near the river.", "A second text about other things and with other words."]


def documents(spark, texts, lang=None):
    return spark.createDataFrame([(k, text, lang, "web", 0) for k, text in enumerate(texts)], DOCUMENTS)


def test_documents_without_any_label_stay(spark, odd):
    kept = pipeline.keep_known_language(spark, documents(spark, [*GOOD, None, "", "123"]), odd)
    assert [r.text for r in kept.orderBy("doc_id").collect()] == GOOD


def test_stages_keep_other_columns_and_their_names(spark, odd):
    rows = documents(spark, [GOOD[0], None, ""], "en").selectExpr("*", "1 AS both", "'a' AS encoded", "'x' AS tokens", "doc_id AS component")
    for _, stage in pipeline.STAGES[1:]:
        rows = stage(spark, rows, odd)
    found = {r.doc_id: r for r in rows.collect()}
    assert set(rows.columns) == {*rows.columns, "both", "encoded", "component", "tokens", "n_tokens"} and len(rows.columns) == 10
    assert {k: (r.text, r.both, r.encoded) for k, r in found.items()} == {0: (GOOD[0], 1, "a"), 1: ("", 1, "a"), 2: ("", 1, "a")}
    assert found[0].n_tokens == len(found[0].tokens) > 5 and found[1].n_tokens == 0


def test_whole_pipeline(spark, sf0001):
    rows = pipeline.run(spark, sf0001)
    before = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert 0.5 * before.count() < rows.count() < before.count()
    assert rows.join(before, "doc_id", "left_anti").count() == 0 and rows.where("n_tokens = 0 or text = ''").count() == 0


def test_workers_need_no_copy_of_the_package(tmp_path):
    root = os.path.dirname(os.path.abspath(pipeline.__file__))
    script = tmp_path / "run.py"
    script.write_text(textwrap.dedent(f"""
        import os, sys, tempfile
        from pyspark.sql import SparkSession
        sys.path.insert(0, {root!r})
        from quire.llm import jobs
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
                 .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
        def has_package(_):
            import importlib.util
            return importlib.util.find_spec("quire") is not None
        assert spark.sparkContext.parallelize([1], 1).map(has_package).collect() == [False]
        tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
        for job in (jobs.document_languages, jobs.document_tokens, jobs.benchmark_leaks, jobs.document_personal_data,
                    jobs.similar_documents, jobs.vector_codes, jobs.vector_clusters, jobs.document_shards):
            job(spark, tables).collect()
        print("all ran")
    """))
    # Installed libraries may come by this path, too; only the folders that hold the package go.
    path = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and not os.path.isdir(os.path.join(p, "quire"))]
    environment = os.environ | {"PYTHONPATH": os.pathsep.join(path)}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=600, check=False)
    assert "all ran" in done.stdout, done.stderr[-3000:]
