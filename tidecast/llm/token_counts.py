"""Linear-time WordPiece token counting without materialising the tokens (Song et al., 2021).

Greedy WordPiece tokenisation repeatedly takes the longest matching piece. The automaton is a trie of the vocabulary.
When the next byte has no edge, a failure link points to the node for the remaining suffix, and a precomputed count
gives the number of pieces emitted by that transition (the failure pops). Each byte is read only once.

Word-initial pieces are prefixed with a space, so a single trie holds both initial and continuation pieces.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tidecast.llm.texts import map_text_slices, split_words, sum_per_text

_ROOT, _NO_LINK = 0, -1
_SLICE_BYTES = 8 << 20


class PieceAutomaton(NamedTuple):
    """A vocabulary trie with ``edges`` keyed by ``node << 8 | byte``, and a failure link and pop count per node."""

    edges: Mapping[int, int]
    links: Sequence[int]
    popped: Sequence[int]

    @classmethod
    def build(cls, pieces: Iterable[bytes]) -> PieceAutomaton:
        """Build the trie and its failure links from the vocabulary pieces."""
        edges, children, terminal_nodes = {}, [[]], set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                if node << 8 | byte not in edges:
                    edges[node << 8 | byte] = len(children)
                    children[node].append(byte)
                    children.append([])
                node = edges[node << 8 | byte]
            terminal_nodes.add(node)

        links = [_NO_LINK] * len(children)
        popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte in children[parent]:
                queue.append(node := edges[parent << 8 | byte])
                if node in terminal_nodes:
                    links[node], popped[node] = _ROOT, 1
                    continue
                fallback, n_popped = links[parent], popped[parent]
                while fallback != _NO_LINK and fallback << 8 | byte not in edges:
                    fallback, n_popped = links[fallback], n_popped + popped[fallback]
                if fallback != _NO_LINK:
                    links[node], popped[node] = edges[fallback << 8 | byte], n_popped
        return cls(edges, links, popped)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in the word's greedy tokenisation, or 0 if it cannot be tokenised."""
        edges, links, popped = self
        node, n_pieces = _ROOT, 0
        for byte in b" " + word:
            while (next_node := edges.get(node << 8 | byte)) is None:
                node, n_pieces = links[node], n_pieces + popped[node]
                if node == _NO_LINK:
                    return 0
            node = next_node
        while node > _ROOT:
            node, n_pieces = links[node], n_pieces + popped[node]
        return n_pieces if node == _ROOT else 0


def read_pieces(path: str) -> list[bytes]:
    """Read the vocabulary from a ``tokenizers`` JSON file: WordPiece, or byte-level with space-prefixed words.

    Only the vocabulary is used, so for a BPE model the greedy count only approximates the actual token count.
    """
    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    if prefix := model.get("continuing_subword_prefix"):
        return [
            f" {piece}".removeprefix(f" {prefix}").encode() for piece in model["vocab"]
        ]
    # Byte-level vocabularies map visible Latin-1 characters to themselves and other bytes to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    pieces = [
        piece.translate(byte_decoder).encode("latin-1") for piece in model["vocab"]
    ]
    if model.get("end_of_word_suffix") or b" " not in pieces:
        raise ValueError(
            f"{path} marks neither the starts of words nor their continuations"
        )
    return pieces


def count_tokens(text: Column | str, automaton: PieceAutomaton) -> Column:
    """Return a struct column of ``n_words``, ``n_tokens`` and ``n_unknown``; all are 0 for null or blank text.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenised counts as one
    unknown token.
    """

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        distinct_words, codes, bounds = split_words(texts)
        word_bytes = distinct_words.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        n_pieces = np.fromiter(
            map(automaton.count, word_bytes), np.int64, len(word_bytes)
        )[codes]
        n_tokens = sum_per_text(n_pieces.clip(1), bounds)
        n_unknown = sum_per_text(n_pieces == 0, bounds)
        return {
            "n_words": np.diff(bounds),
            "n_tokens": n_tokens,
            "n_unknown": n_unknown,
        }

    return map_text_slices(
        count_batch, "n_words long, n_tokens long, n_unknown long", text, _SLICE_BYTES
    )
