"""Compact document fingerprints using one-permutation MinHash, built from native column expressions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification, using the first
non-empty bin in a per-bin probe sequence (Shrivastava, 2017). Only the low bits of each bin are
stored, and `likeness` corrects for the resulting random collisions (Li and König, 2010). This
requires no shuffle and runs no Python on executors.
"""

import hashlib
import itertools
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm import corpus
from spinledger.llm.shingles import (
    NON_SPACE,
    SHINGLE_WORDS,
    bind,
    hash_shingles,
    tokenize_words,
)


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Computes fingerprints of `bins` values of `bits` bits each, packed into an array of longs."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "bins and bits must be powers of two, and bits at most 32."
            )
        if self.bins * self.bits < 64:
            raise ValueError("A fingerprint needs at least 64 bits.")

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `fingerprint` for every row, including null and duplicate ids."""
        return docs.select(
            corpus.doc_id(), self.fingerprint(corpus.text()).alias("fingerprint")
        )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a full text, normalizing case and whitespace.

        Text shorter than a shingle is treated as one shingle. Null or blank text yields all zeros.
        """
        tokens = tokenize_words(F.coalesce(text, F.lit("")), NON_SPACE)
        hashes = F.sort_array(hash_shingles(tokens, self.shingle_words))
        return reduce(
            bind, [self._least_per_bin, self._densified, self._packed], hashes
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        unsigned_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        lsb_mask = int.from_bytes(unsigned_mask.to_bytes(8), signed=True)

        def count_mismatched_bins(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(lsb_mask)
            )

        mismatches_per_long = F.zip_with(left, right, count_mismatched_bins)
        n_mismatches = F.aggregate(
            mismatches_per_long, F.lit(0), lambda acc, x: acc + x
        )
        collision_prob = 2.0**-self.bits
        estimate = (1 - n_mismatches / self.bins - collision_prob) / (
            1 - collision_prob
        )
        return bind(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _bin(self, value: Column) -> Column:
        return F.shiftrightunsigned(value, 65 - self.bins.bit_length()).cast("int")

    def _least_per_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda h, i: ~self._bin(h).eqNullSafe(
                self._bin(F.get(sorted_hashes, i - 1))
            ),
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Return one hash per bin, filling empty bins by densification.

        A copied hash is rehashed with the target bin's index. Otherwise, a random low-bit
        collision between two short texts in one bin would propagate to every bin filled from it.
        """
        probes = F.from_json(
            F.lit(str(probe_sequences(self.bins))), "array<array<int>>"
        )

        def fill_bins(min_by_bin: Column) -> Column:
            def get_bin_hash(probe_sequence: Column, bin_index: Column) -> Column:
                source_bin = F.array_intersect(probe_sequence, F.map_keys(min_by_bin))[
                    0
                ]
                fallback = F.when(
                    F.size(min_by_bin) > 0,
                    F.xxhash64(min_by_bin[source_bin], bin_index),
                )
                return F.coalesce(min_by_bin[bin_index], fallback, F.lit(0))

            return F.transform(probes, get_bin_hash)

        return bind(
            F.map_from_arrays(
                F.transform(min_hashes, lambda h: self._bin(h)), min_hashes
            ),
            fill_bins,
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits
        value_mask = 2**self.bits - 1
        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long)),
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_long),
                F.lit(0).cast("long"),
                lambda acc, x: F.shiftleft(acc, self.bits).bitwiseOR(
                    x.bitwiseAND(value_mask)
                ),
            ),
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    digits = F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))


@cache
def probe_sequences(bins: int) -> list[list[int]]:
    """Return each bin's probe sequence: all bins, ordered by first hit of hash(bin, attempt)."""
    sequences = []
    for bin_index in range(bins):
        visited, attempts = {}, itertools.count()
        while len(visited) < bins:
            digest = hashlib.blake2b(
                b"%d:%d" % (bin_index, next(attempts)), digest_size=4
            ).digest()
            visited.setdefault(int.from_bytes(digest) % bins)
        sequences.append(list(visited))
    return sequences
