"""Test the pipeline stages on injected synthetic documents, and every job on empty tables."""

import inspect
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import random_text, read_shared_rows
from tests.support import assert_same_rows, rows
from tillhouse.llm import jobs
from tillhouse.llm.bpe import tokenizer_file
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.scratch import stage
from tillhouse.session import map_concurrently
from tillhouse.sources.journal import Journal

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
CONFLICTING_COLUMNS = (
    "score",
    "rejected",
    "row",
    "kept",
    "fingerprint",
    "spans",
    "ids",
)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(0)
    corpus = read_shared_rows("documents", "doc_id", "text", "lang", tables="sf0.001")
    words = [
        word
        for _, text, lang in corpus
        if lang == "en"
        for word in text.split()
        if word.isalpha()
    ]
    clean, duplicated, passage, passage_prefix, pii_prefix = (
        " ".join(rng.sample(words, size)) for size in (90, 900, 60, 300, 90)
    )
    texts = {
        1000: clean,
        1001: random_text(rng, 100, "абвгдеж"),
        1002: None,
        1003: "",
        1004: duplicated,
        1005: f"{duplicated} the",
        1006: f"{passage}.",
        1007: f"{passage_prefix}\n{passage}",
        1008: f"{pii_prefix} nobody@example.org",
        1009: clean[:200],
        None: " ".join(rng.sample(words, 50)),
    }
    docs = [
        *corpus,
        *((doc_id, text, None) for doc_id, text in texts.items()),
        (1000, clean, None),
    ]
    return texts, [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in docs
    ]


def test_each_stage_takes_effect_and_full_run_packs_remaining_documents(
    spark, tmp_path, planted
):
    texts, input_rows = planted
    source_df = create_small_dataframe(
        spark, input_rows, SCHEMAS["documents"]
    ).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))
    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs, stage_outputs = jobs.read_corpus_table(spark, str(tmp_path)), []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == source_df.dtypes
        assert_same_rows(
            docs.selectExpr("n_chars = length(text)", *CONFLICTING_COLUMNS).distinct(),
            [(True, *["own"] * 7)],
        )
        stage_outputs.append(
            {
                doc_id: text
                for doc_id, text in rows(docs.select("doc_id", "text"))
                if doc_id in texts
            }
        )

    expected = {
        doc_id: text
        for doc_id, text in texts.items()
        if doc_id not in (1001, 1002, 1003)
    }
    assert stage_outputs[0] == expected
    del expected[1005]
    assert stage_outputs[1] == expected
    del expected[1009]
    expected[1007] = texts[1007].partition("\n")[0] + "\n"
    assert stage_outputs[2] == expected
    assert stage_outputs[3] == expected | {
        1008: texts[1008].replace("nobody@example.org", "[EMAIL]")
    }

    tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.PACKING_TOKENIZER)))
    token_counts = [
        (doc.doc_id, len(tokenizer.encode(doc.text).ids) + 1) for doc in docs.collect()
    ]
    corpus_pipeline.main([str(tmp_path), str(tmp_path)])
    pieces, sequences = (
        jobs.read_corpus_table(spark, str(tmp_path), name)
        for name in ("pieces", "sequences")
    )
    assert_same_rows(pieces.groupBy("doc_id").sum("length"), token_counts)
    assert sequences.count() == math.ceil(
        sum(count for _, count in token_counts) / 1024
    )


def test_failed_run_resumes_and_changed_input_reruns_all_stages(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    work_dir = str(tmp_path / "work")
    stage_calls = []

    def append_documents(first_id, last_id):
        docs = spark.range(first_id, last_id + 1).selectExpr(
            "id AS doc_id", "'word' AS text"
        )
        docs.write.mode("append").parquet(f"{data_dir}/documents.parquet")

    def run_pipeline(last_stage):
        def filter_even_ids(spark, docs, sf_dir):
            stage_calls.append("even")
            return docs.filter("doc_id % 2 = 0")

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("even", filter_even_ids), ("packing", last_stage)],
        )
        corpus_pipeline.main([data_dir, data_dir, "--work-dir", work_dir])
        return sorted(
            doc_id
            for (doc_id,) in rows(
                jobs.read_corpus_table(spark, data_dir, "pieces").select("doc_id")
            )
        )

    append_documents(0, 3)
    with pytest.raises(PySparkException, match="crash"):
        run_pipeline(
            lambda spark, docs, sf_dir: docs.select(
                raise_error("crash").cast("long").alias("doc_id")
            )
        )
    assert run_pipeline(corpus_pipeline.pack) == [0, 2] and len(stage_calls) == 1
    append_documents(4, 5)
    assert run_pipeline(corpus_pipeline.pack) == [0, 2, 4] and len(stage_calls) == 2
    assert [
        checkpoint["rows"]
        for checkpoint in Journal(spark, work_dir).state["stages"].values()
    ] == [3, 3]


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_small_dataframe(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    functions = (
        job
        for _, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    )
    all_jobs = [
        job for job in functions if "data_dir" in inspect.signature(job).parameters
    ] + [corpus_pipeline.run]
    results = map_concurrently(
        spark, lambda job: job(spark, str(tmp_path)).collect(), all_jobs
    )
    assert len(results) > 10 and not any(results.values())
