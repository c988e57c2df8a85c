"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with `doc_id` and `text`, and

- null text is treated as empty, and text is never truncated;
- rows with null or duplicate ids are still treated as separate documents;
- other columns are ignored regardless of their names, and filters pass them through unchanged;
- empty input produces an empty result.

The rest of the library does not depend on this package.
"""
