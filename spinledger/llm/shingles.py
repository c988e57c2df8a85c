"""Column expressions for word tokenization and shingling."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

LETTERS_AND_DIGITS = r"[\p{L}\p{N}\p{M}]+"
NON_SPACE = r"\S+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every element in an array function that uses it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def tokenize_words(text: Column, pattern: str) -> Column:
    """Lowercase `text` and return all matches of `pattern`."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def build_shingles(words: Column, width: int) -> Column:
    """Return every shingle of `width` consecutive words, joined by spaces.

    An array shorter than `width` produces one shingle, and an empty array produces none.
    """
    return _map_sliding_windows(words, width, lambda *window: F.concat_ws(" ", *window))


def hash_shingles(words: Column, width: int) -> Column:
    """Return a 64-bit hash per shingle (see `build_shingles`) without building the strings."""
    return _map_sliding_windows(words, width, F.xxhash64)


def _map_sliding_windows(
    sequence: Column, width: int, combine: Callable[..., Column]
) -> Column:
    def map_windows(items: Column) -> Column:
        first_items = F.slice(items, 1, F.greatest(F.size(items) - width + 1, F.lit(1)))
        return F.transform(
            first_items,
            lambda first, i: combine(
                first, *(F.get(items, i + j) for j in range(1, width))
            ),
        )

    return bind(sequence, map_windows)
