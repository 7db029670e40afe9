"""The stages that drop documents, on rows whose ids are null or repeated."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import hide_people, keep_first_copies, keep_quality, keep_uncontaminated, pack_sequences
from eventlens.session import table_path
from tests.llm.corpus import documents


@pytest.mark.parametrize("stored", [True, False])
def test_rows_are_dropped_for_their_own_text(spark, tmp_path, stored):
    def frame(rows, name):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        if stored:
            docs.write.parquet(f"{tmp_path}/{name}")
            docs = spark.read.parquet(f"{tmp_path}/{name}")
        return docs

    def kept(stage, rows):
        return Counter(map(tuple, stage(spark, frame(rows, stage.__name__), str(tmp_path)).collect()))

    leak = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("a", leak)], "item_id string, text string").write.parquet(table_path(str(tmp_path), "benchmark"))
    rows = [(1, f"x {leak}"), (1, "clean"), (None, f"y {leak}"), (None, "clean too"), (2, "clean"), (2, "clean")]
    assert kept(keep_uncontaminated, rows) == Counter([rows[1], rows[3], rows[4], rows[5]])

    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (7, "other"),
            (None, "g h i j k l"), (None, "g h i j k l"), (None, None)]
    assert kept(keep_first_copies, rows) == Counter([rows[3], rows[4], rows[5], rows[7]])

    good = [(i, text) for i, text, *_ in documents(400) if text and len(text) > 200]
    # Made poor on purpose.
    poor = [(1000 + i, re.sub(r"\S+", lambda m: m[0].upper() + "!!", text)) for i, text in good]
    spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + poor], "doc_id long, quality int").write.parquet(
        table_path(str(tmp_path), "labels"))
    odd = [(None, poor[0][1]), (good[0][0], poor[1][1])]
    found = kept(keep_quality, good + poor + odd)
    assert not any(row in found for row in odd) and found[good[0]] == 1


def test_people_are_hidden_and_columns_kept(spark):
    # An invented person; columns named like those that stages make themselves.
    rows = [(1, "Mrs Anna Smith came", 5, 7, "x"), (None, None, None, 8, "y"), (2, "", 0, 9, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, _row_key int, id string")
    found = {r._row_key: r for r in hide_people(spark, docs, "").collect()}
    assert "Anna" not in found[7].text and found[7].n_chars == len(found[7].text) and found[8].text is None
    assert sorted(x._row_key for x in keep_first_copies(spark, docs, "").collect()) == [7, 8, 9]
    assert hide_people(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text", "_row_key", "id"]
    packed = pack_sequences(spark, docs, "")
    assert packed.where("doc_tokens = 1").count() == 2


def test_all_stages_run_over_the_tables(spark, data_dir):
    found = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    full = found.groupBy("sequence_id", "context_size").agg({"ids": "count"}).count()
    assert 0 < full <= found.count()
    assert found.where("octet_length(ids) = 0 or octet_length(ids) > 4 * context_size").isEmpty()
