"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts with one state that has a self-loop for every byte, and adds a gadget for
each merge (u, v) in turn: a transition `uv` parallel to every path `u`, `v`, and a copy of the
target state of `u` without the transition `v`. A word has exactly one accepting path, whose
labels are its tokens.

A dense transition table would need an entry for every pair of tokens. Two properties allow a
compact representation. All transitions with the same label share a target state. And if tokens
are numbered in post-order, with each merged token a child of its left operand, every gadget
removes one contiguous range of numbers.
"""

from array import array
from bisect import bisect_left, bisect_right

import pyarrow as pa

from spinledger.llm.vocabulary import Vocabulary
from spinledger.llm.word_encoder import WordEncoder, split_bytes, concat_bytes

START_STATE = 0
_NONE = -1


class TokenAutomaton(WordEncoder):
    """A tokenization DFA compiled from a vocabulary's BPE merges."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary.added)
        self._labels = pa.array(vocabulary.labels, pa.binary())
        self._lengths = [len(label) for label in vocabulary.labels]
        self._add_gadgets(vocabulary)
        self._index_labels(vocabulary.labels)

    def step(self, state: int, token: int) -> int | None:
        """Return the next state for `token`, or None if `state` has no such transition."""
        is_missing = bisect_right(self._missing[state], self._number[token]) & 1
        return None if is_missing else self._target[token]

    def encode_word(self, word: bytes) -> list[int]:
        """Return the token ids along the unique accepting path for `word`.

        Transitions are tried longest first, with backtracking. Every prefix of the word also has
        a unique path, so no position is entered twice and the runtime is linear in word length.
        """
        lengths = self._lengths
        prefix_tokens = self._shorter
        tokens = []
        states = [START_STATE]
        position, token = 0, self._longest_label(word, 0)
        while position < len(word):
            if token == _NONE:
                states.pop()
                position -= lengths[tokens[-1]]
                token = prefix_tokens[tokens.pop()]
            elif (state := self.step(states[-1], token)) is None:
                token = prefix_tokens[token]
            else:
                states.append(state)
                tokens.append(token)
                position += lengths[token]
                token = self._longest_label(word, position)
        return tokens

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids by concatenating the tokens' bytes."""
        data, byte_offsets = concat_bytes(self._labels.take(ids.flatten()))
        list_offsets = ids.offsets.to_numpy()
        return split_bytes(data, byte_offsets[list_offsets - list_offsets[0]])

    def _add_gadgets(self, vocabulary: Vocabulary) -> None:
        """Build the transition table. Unreachable tokens have no target state."""
        n_tokens = len(vocabulary.labels)
        merges = vocabulary.merges
        byte_tokens = {
            token for token, label in enumerate(vocabulary.labels) if len(label) == 1
        }
        subtree_sizes = [1] * n_tokens
        for left, _, merged in reversed(merges):
            subtree_sizes[left] += subtree_sizes[merged]

        # Each subtree gets a contiguous range of numbers with its root last. `next_free` holds
        # the first number in each range that has not been allocated to a merge yet.
        self._number, next_free, offset = [0] * n_tokens, {}, 0
        for token in byte_tokens:
            next_free[token], offset = offset, offset + subtree_sizes[token]
            self._number[token] = offset - 1

        self._target = [
            START_STATE if token in byte_tokens else None for token in range(n_tokens)
        ]
        self._missing = [array("I")]
        for left, right, merged in merges:
            if merged in next_free or left not in next_free or right not in next_free:
                raise ValueError(
                    "Each merge must make a new token out of earlier ones."
                )
            excluded_range = next_free[right], self._number[right] + 1
            next_free[merged] = next_free[left]
            next_free[left] += subtree_sizes[merged]
            self._number[merged] = next_free[left] - 1
            left_target = self._target[left]
            if left_target is not None and self.step(left_target, right) is not None:
                self._target[merged] = self._target[right]
                self._target[left] = len(self._missing)
                self._missing.append(
                    _add_range(self._missing[left_target], *excluded_range)
                )

    def _index_labels(self, labels: list[bytes]) -> None:
        """Build a byte trie of the token labels for longest-prefix matching."""
        self._next, self._longest, self._shorter = {}, [_NONE], [_NONE] * len(labels)
        tokens = [
            token for token, target in enumerate(self._target) if target is not None
        ]
        for token in sorted(tokens, key=labels.__getitem__):
            node = 0
            for byte in labels[token]:
                if node << 8 | byte not in self._next:
                    self._next[node << 8 | byte] = len(self._longest)
                    self._longest.append(self._longest[node])
                node = self._next[node << 8 | byte]
            self._shorter[token], self._longest[node] = self._longest[node], token
        if any(byte not in self._next for byte in range(256)):
            raise ValueError("The vocabulary must have a token for every byte.")

    def _longest_label(self, word: bytes, position: int) -> int:
        node, get_child = 0, self._next.get
        for index in range(position, len(word)):
            if (child := get_child(node << 8 | word[index])) is None:
                break
            node = child
        return self._longest[node]


def _add_range(bounds: array, low: int, high: int) -> array:
    """Merge `[low, high)` into an interval set stored as alternating start and end bounds."""
    low_index = bisect_left(bounds, low)
    high_index = bisect_right(bounds, high)
    new_bounds = [
        bound
        for bound, index in ((low, low_index), (high, high_index))
        if index % 2 == 0
    ]
    return bounds[:low_index] + array("I", new_bounds) + bounds[high_index:]
