import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spinledger.llm.fingerprints import OnePermutationMinHash, as_hex, probe_sequences
from tests.compare import sort_rows, rows
from tests.llm.samples import (
    documents,
    make_df,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)


def shingle_set(text) -> set:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def chained_hash(*parts: bytes) -> int:
    value = 42
    for part in parts:
        value = xxh64_intdigest(part, value)
    return value


def reference_fingerprint(text) -> str:
    hashes = sorted(
        (chained_hash(*shingle) for shingle in shingle_set(text)), reverse=True
    )
    min_by_bin = {value >> 57: value for value in hashes}
    signature = [0] * 128
    for bin_id, sequence in enumerate(probe_sequences(128) if min_by_bin else []):
        probed_hash = next(
            min_by_bin[probe] for probe in sequence if probe in min_by_bin
        )
        densified = chained_hash(
            probed_hash.to_bytes(8, "little"), bin_id.to_bytes(4, "little")
        )
        signature[bin_id] = min_by_bin.get(bin_id, densified) & 0xFF
    return bytes(signature).hex()


def test_edge_case_fingerprints_match_reference(spark):
    input_rows = edge_case_rows() + [
        (n_words, generate_prose(1, n_words)) for n_words in (4, 5, 6, 130, 700)
    ]
    docs = with_clashing_columns(documents(spark, input_rows))
    actual = OnePermutationMinHash().fingerprint_documents(docs)
    assert rows(actual.select("doc_id", as_hex(F.col("fingerprint")))) == sort_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in input_rows
    )


@pytest.mark.parametrize("bits, spread", [(8, 0.06), (2, 0.08), (1, 0.11)])
def test_similarity_is_unbiased_jaccard_estimate(spark, bits, spread):
    pairs = []
    for index in range(200):
        n_words = (30, 150, 600)[index % 3]
        prefix = generate_prose(index, n_words * (4 + index % 7) // 10)
        text_a, text_b = (
            f"{prefix} {generate_prose(seed + index, n_words // 5)}"
            for seed in (1_000, 2_000)
        )
        a, b = shingle_set(text_a), shingle_set(text_b)
        pairs.append((text_a, text_b, len(a & b) / len(a | b)))
    minhash = OnePermutationMinHash(bits=bits)
    similarity = minhash.likeness(
        *(minhash.fingerprint(F.col(c)) for c in ("one", "other"))
    )
    pairs_df = make_df(spark, pairs, one="str", other="str", jaccard="double")
    errors = np.array(
        rows(pairs_df.select((similarity - F.col("jaccard")).alias("error")))
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < spread


def test_similarity_ranges_from_zero_to_one(spark):
    minhash = OnePermutationMinHash()
    pairs = [
        (1, "A b  c", "a B c"),
        (2, None, " "),
        (3, "", generate_prose(1, 99)),
        (4, "this", "that"),
    ]
    similarity = minhash.likeness(
        *(minhash.fingerprint(F.col(c)) for c in ("one", "other"))
    )
    pairs_df = make_df(spark, pairs, n="int64", one="str", other="str")
    actual = dict(rows(pairs_df.select("n", similarity.alias("likeness"))))
    assert (
        actual[1] == actual[2] == 1 and 0 <= actual[3] < 0.03 and 0 <= actual[4] < 0.03
    )


def test_empty_input(spark):
    assert (
        rows(OnePermutationMinHash().fingerprint_documents(documents(spark, []))) == []
    )


@pytest.mark.parametrize("bins, bits", [(100, 8), (128, 3), (8, 4)])
def test_rejects_sizes_that_cannot_be_bit_packed(bins, bits):
    with pytest.raises(ValueError):
        OnePermutationMinHash(bins, bits)
