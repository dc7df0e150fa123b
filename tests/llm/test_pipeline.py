"""All test documents are synthetic, including the password embedded in one of them."""

from collections import Counter

import pytest

import corpus_pipeline
from ludorec.runtime.scratch import checkpoint_to_parquet
from ludorec.runtime.small_tables import create_local_relation
from tests.llm.support import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: generate_text(n, 120) for n in range(100)}
    edge_cases = {
        100: None,
        101: "12 34",
        102: "語言文字" * 40,
        103: clean_texts[0],
        104: f"{clean_texts[1]} again",
        105: f"{generate_text(105, 60)} password: hunter2222 {generate_text(106, 60)}",
        106: generate_text(107, 20_000),
    }
    rows = [
        (n, text, "aa", "hot" if n < 80 else f"s{n % 2}", len(text))
        for n, text in clean_texts.items()
    ]
    rows += [(n, text, None, None, None) for n, text in edge_cases.items()] + rows[-1:]
    docs = with_conflicting_columns(
        create_local_relation(spark, rows, DOCUMENTS_SCHEMA)
    )
    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint_to_parquet(stage(spark, docs, ""))
        stage_outputs[name] = docs.collect()

    ids_by_stage = {
        name: sorted(row.doc_id for row in output)
        for name, output in stage_outputs.items()
    }
    assert ids_by_stage["language_id"] == [*clean_texts, 99, 103, 104, 105, 106]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["secret_scan"]
        == [*clean_texts, 105, 106]
    )
    texts = {
        row.doc_id: row.text
        for row in stage_outputs["secret_scan"]
        if row.n_chars == len(row.text)
    }
    redacted = edge_cases[105].replace("password: hunter2222", "<SECRET>")
    assert texts == clean_texts | {105: redacted, 106: edge_cases[106]}
    source_counts = Counter(row.source for row in stage_outputs["source_mixing"])
    assert 40 <= source_counts.pop("hot") <= 64 and source_counts == {
        "s0": 10,
        "s1": 10,
        None: 2,
    }
    assert sorted(set(ids_by_stage["packing"])) == ids_by_stage["source_mixing"]


@pytest.mark.parametrize("name", ["near_duplicates", "source_mixing"])
def test_hot_key_salting_preserves_other_columns(spark, as_if_huge, name):
    rows = [(n, generate_text(n, 20), "aa", "web", None) for n in range(8)]
    docs = with_conflicting_columns(
        create_local_relation(spark, rows + rows[:1] * 60, DOCUMENTS_SCHEMA)
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert set(map(str, result.collect())) == set(map(str, docs.collect()))


def test_handles_empty_input(spark, tmp_path):
    create_local_relation(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_id_without_labels_keeps_texts_containing_letters(spark):
    docs = create_local_relation(
        spark, [(1, "word", None, None, 4), (2, "42", None, None, 2)], DOCUMENTS_SCHEMA
    )
    result = corpus_pipeline.identify_language(spark, docs, "")
    assert [row.doc_id for row in result.collect()] == [1]
