import random
from fractions import Fraction

import regex

from spinledger.llm import queries
from spinledger.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import sort_rows, rows
from tests.llm.samples import (
    documents,
    make_df,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)


def shingle_set(text) -> set:
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force(doc_rows, items) -> list[tuple]:
    shingled_docs = [(doc_id, shingle_set(text)) for doc_id, text in set(doc_rows)]
    return sort_rows(
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for item_id, text in set(items)
        if (item_shingles := shingle_set(text))
        for doc_id, doc_shingles in shingled_docs
        if len(item_shingles & doc_shingles) >= Fraction(4, 5) * len(item_shingles)
    )


def make_benchmark_df(spark, items):
    return with_clashing_columns(make_df(spark, items, item_id="int64", text="str"))


def test_no_false_positives_or_negatives_near_threshold(spark, either_plan):
    rng = random.Random(3)
    template = "Answer the following question in one word:"
    items = [
        (i, generate_prose(i, n_words))
        for i, n_words in enumerate([5, 9, 14, 20, 37, 70, 140, 600])
    ]
    items += [(20 + i, f"{template} {generate_prose(20 + i, 12)}") for i in range(20)]
    doc_rows = [(i, f"{template} {generate_prose(1_000 + i, 30)}") for i in range(50)]
    for doc_id in range(100, 400):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1))]).upper()
        doc_rows.append(
            (doc_id, f"{generate_prose(doc_id, rng.choice([1, 50, 900]))} {excerpt}")
        )
    items += [
        (50, None),
        (51, "..."),
        (52, "One!"),
        (None, generate_prose(909, 30)),
        items[3],
    ]
    items += [(53, generate_prose(906, 45_000)[-300:]), (53, generate_prose(907, 20))]
    doc_rows += edge_case_rows()

    expected = brute_force(doc_rows, items)
    assert {0.8, 1.0} <= {row[-1] for row in expected}
    docs = with_clashing_columns(documents(spark, doc_rows))
    assert rows(find_contamination(docs, make_benchmark_df(spark, items))) == expected


def test_drops_only_contaminated_rows(spark, either_plan):
    leaked = [generate_prose(907, 60), generate_prose(911, 60)]
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, enumerate(leaked)))
    assert clean_docs.columns == docs.columns
    assert rows(clean_docs, "doc_id", "text") == sort_rows(
        r for r in edge_case_rows() if r[1] not in leaked
    )


def test_empty_corpus_or_benchmark(spark, either_plan):
    assert (
        rows(
            find_contamination(
                documents(spark, []), make_benchmark_df(spark, [(1, "a b c d e")])
            )
        )
        == []
    )
    assert (
        rows(
            find_contamination(
                documents(spark, [(1, "a b c d e")]), make_benchmark_df(spark, [])
            )
        )
        == []
    )


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text"),
        read_stored_rows(corpus_dir, "benchmark", "item_id", "text"),
    )
    assert (
        expected
        and rows(queries.find_contaminated_documents(spark, corpus_dir)) == expected
    )
