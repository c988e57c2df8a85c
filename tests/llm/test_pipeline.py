import pytest

import corpus_pipeline
from spinledger.llm.secret_scan import MASK
from spinledger.session import stage
from tests.compare import rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)


def test_each_stage_filters_or_redacts_expected_rows(
    spark, corpus_dir, tokenizer, either_plan
):
    (benchmark_text,), *_ = read_stored_rows(corpus_dir, "benchmark", "text")
    # The low-quality text and the password are synthetic test data.
    input_rows = [
        (1, generate_prose(1, 3_000)),
        (2, generate_prose(2, 200).replace(" ", "### ")),
        (3, generate_prose(1, 3_000) + " More."),
        (4, f"{generate_prose(4, 900)} {benchmark_text} {generate_prose(5, 900)}"),
        (5, f"{generate_prose(6, 200)} password=7c1e9a44b0d2 {generate_prose(7, 200)}"),
    ]
    docs, ids_per_stage = documents(spark, input_rows), []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        result = stage(apply(spark, docs, corpus_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        ids_per_stage.append([doc_id for doc_id, in rows(docs, "doc_id")])
    assert ids_per_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]

    texts = [input_rows[0][1], input_rows[4][1].replace("7c1e9a44b0d2", MASK)]
    assert rows(docs, "doc_id", "n_chars") == list(zip([1, 5], map(len, texts)))
    encoded = rows(corpus_pipeline.tokenize(spark, docs, corpus_dir))
    assert [row[2:] for row in encoded] == [
        (tokenizer.encode(text).ids, text) for text in texts
    ]


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, corpus_dir, name, apply):
    docs = stage(
        with_clashing_columns(
            documents(spark, [(*row, None) for row in edge_case_rows()])
        )
    )
    result = stage(apply(spark, docs, corpus_dir))
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    assert {(-906,), (909,), (910,), (None,)} <= set(rows(result, "doc_id"))
    assert rows(stage(apply(spark, stage(docs.limit(0)), corpus_dir))) == []


def test_pipeline_filters_deduplicates_and_redacts_documents(spark, corpus_dir):
    result = rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "text")
    labels = dict(read_stored_rows(corpus_dir, "labels", "doc_id", "quality"))
    assert 600 < len(result) == len({text for _, text in result})
    assert sum(labels.get(doc_id) == 0 for doc_id, _ in result) <= 1
    assert any(MASK in text for _, text in result) and not any(
        "AKIA" in text for _, text in result
    )
