"""The toxic texts and PII in this module are synthetic test data."""

from pyspark.sql import functions as F

import corpus_pipeline
from haulbook.llm import jobs
from haulbook.llm.__main__ import main
from tests.llm.corpora import EDGE_CASE_ROWS, add_clashing_columns, make_corpus, prose


def write_inputs(spark, data_dir, doc_rows, labels, benchmark_rows) -> str:
    documents = add_clashing_columns(
        make_corpus(spark, doc_rows), "_toxicity"
    ).withColumn("n_chars", F.length("text").cast("long"))
    documents.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_corpus(spark, benchmark_rows, "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean_ids, toxic_ids = range(40), range(100, 140)
    rows = (
        [(n, prose(n, 80)) for n in clean_ids]
        + [(n, f"{prose(n, 80)} you wretched nitwit") for n in toxic_ids]
        + EDGE_CASE_ROWS
    )
    rows += [
        rows[0],
        (200, prose(1, 80).upper()),
        (201, f"{prose(201, 50)} {prose(999, 12)}"),
        (202, f"{prose(202, 50_000)} someone@mail.example"),
    ]
    labels = [(n, 0) for n in clean_ids] + [(n, 1) for n in toxic_ids]
    data_dir = write_inputs(spark, tmp_path, rows, labels, [(1, prose(999, 20))])

    docs = original = jobs.read_table(spark, data_dir, "documents")
    expected_ids = {doc_id for doc_id, _ in rows}
    dropped_ids_by_stage = [set(toxic_ids), {200, 9002, 9003}, {201}, set()]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs, expected_ids = (
            spark.read.parquet(f"{data_dir}/{name}"),
            expected_ids - dropped_ids,
        )
        assert docs.schema == original.schema
        assert {row.doc_id for row in docs.collect()} == expected_ids

    expected_texts = dict(rows) | {202: f"{prose(202, 50_000)} [EMAIL]"}
    assert docs.count() == len(expected_ids)
    assert all(
        row.text == expected_texts[row.doc_id]
        and row.n_chars == (row.text and len(row.text))
        for row in docs.collect()
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    } == expected_ids


def test_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], []))
    assert result.count() == 0 and "token_ids" in result.columns


def test_cli_runs_single_job(spark, tmp_path):
    main(
        [
            "rule_verdicts",
            write_inputs(spark, tmp_path, [(1, "too short")], [], []),
            str(tmp_path / "verdicts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "verdicts")).select(
        "doc_id", "kept"
    ).collect() == [(1, False)]
