"""Test the pipeline end to end on edge-case and empty tables, and under simulated executor loss."""

from collections import Counter

import pytest

import corpus_pipeline
from jamcast.llm.frames import materialize
from jamcast.llm.queries import read_table
from tests.llm.corpus import GOOD_IDS, ITEM, JUNK_IDS, SECRET, generate_prose

QUERY = corpus_pipeline.run


def test_stage_results_are_correct_after_shuffle_output_loss(
    spark, odd_corpus, monkeypatch
):
    spark_env = spark._jsc.sc().env()
    writer_type = type(spark.range(1).write)
    original_save = writer_type.save

    def save_and_drop_shuffle_output(*args, **kwargs):
        original_save(*args, **kwargs)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(writer_type, "save", save_and_drop_shuffle_output)
    docs = read_table(spark, odd_corpus, "documents")
    columns, rows_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, odd_corpus))
        assert docs.columns == columns + ["epoch"] * (name == "mix")
        rows_by_stage[name] = docs.collect()
    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in rows_by_stage.items()
    }

    assert ids_by_stage["quality"] >= {*GOOD_IDS, 6, 7, 8, 9, 10, 11} and ids_by_stage[
        "quality"
    ].isdisjoint(JUNK_IDS)
    assert 10 not in ids_by_stage["near_duplicates"]
    duplicate_texts = generate_prose("twice", 100), generate_prose("no id", 70)
    assert Counter(
        row.doc_id
        for row in rows_by_stage["near_duplicates"]
        if row.text in duplicate_texts
    ) == {7: 1, 9: 1}
    uncontaminated_rows = (
        row for row in rows_by_stage["near_duplicates"] if ITEM not in (row.text or "")
    )
    assert Counter(rows_by_stage["decontamination"]) == Counter(uncontaminated_rows)
    assert (
        ids_by_stage["secrets"]
        == ids_by_stage["decontamination"]
        >= {*GOOD_IDS, 7, 8, 9, 11}
    )
    (redacted,) = (
        row for row in rows_by_stage["secrets"] if "<SECRET>" in (row.text or "")
    )
    assert SECRET not in redacted.text and redacted.n_chars == len(redacted.text)

    n_words = {
        name: sum(len((row.text or "").split()) for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert n_words["mix"] == pytest.approx(n_words["secrets"], rel=0.05)
    assert (
        ids_by_stage["mix"] < ids_by_stage["secrets"]
        and max(row.epoch for row in rows_by_stage["mix"]) > 1
    )


def test_empty_corpus_returns_no_rows(result_on, empty_corpus):
    assert result_on(empty_corpus).num_rows == 0
