"""Token counts that follow edits without encoding a document again.

A text is held in leaves that end after white space, below a tree that sums
their characters and tokens.  An edit walks down to the leaves it touches, joins
them with its new text, adds the next leaf while the joint would split a word,
encodes only that, and updates the sums on the way up.

``count_leaves`` encodes documents once and gives a table of texts with the
characters and tokens of their leaves.  ``apply_edits`` takes such a table and
gives the edited one, so a table that is written after each batch of edits is
never encoded as a whole again.

Edits of a document apply in order, each to the text that the one before left.
Positions beyond the end mean the end.  A null text counts as empty, a null new
text deletes, and a null start or length is 0.  Repeated rows of a document each
get all its edits; edits of unknown documents do nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.token_ids import TextEncoder, encoder
from bidlens.llm.words import text_chunks

LEAF_CHARACTERS = 256
_LEAF = re.compile(r".{%d,}?(?:[ \t-\r]+|$)|.+$" % LEAF_CHARACTERS, re.DOTALL)
_BREAKS = " \t\n\x0b\x0c\r"


class CountTree:
    """Leaves of a text and, in heap order, the characters and tokens below each node."""

    def __init__(self, leaves: list[str], tokens: list[int], encode: TextEncoder):
        self.encode, self.leaves = encode, leaves or [""]
        self.first = 1 << (len(self.leaves) - 1).bit_length()
        self.characters, self.tokens = [0] * (2 * self.first), [0] * (2 * self.first)
        self.characters[self.first : self.first + len(leaves)] = map(len, leaves)
        self.tokens[self.first : self.first + len(leaves)] = tokens
        for node in range(self.first - 1, 0, -1):
            self._sum(node)
        self.encoded = 0
        self.parts: dict[int, list[tuple[str, int]]] = {}

    def _sum(self, node: int) -> None:
        self.characters[node] = self.characters[2 * node] + self.characters[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """(leaf, position in it) of a character; the end of the text lies in the last leaf with characters."""
        node = 1
        if at >= self.characters[1]:
            while node < self.first:
                node = 2 * node + (self.characters[2 * node + 1] > 0)
            return node - self.first, self.characters[node]
        while node < self.first:
            node *= 2
            if at >= self.characters[node]:
                at -= self.characters[node]
                node += 1
        return node - self.first, at

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        self.parts.pop(leaf, None)
        node = leaf + self.first
        self.characters[node], self.tokens[node] = len(text), tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def replace(self, start: int, length: int, new: str) -> None:
        total = self.characters[1]
        start = min(max(start, 0), total)
        end = min(start + max(length, 0), total)
        first, before = self._find(start)
        last, after = self._find(end)
        text = self.leaves[first][:before] + new + self.leaves[last][after:]
        while text and text[-1] not in _BREAKS and last + 1 < len(self.leaves):
            last += 1
            text += self.leaves[last]
        if first and not before:  # what stood before may have ended the text without white space
            while first and self.leaves[first - 1][-1:] not in _BREAKS:
                first -= 1
                text = self.leaves[first] + text
        self.encoded += len(text)
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)
        parts = [(part, self.encode.count(part.encode())) for part in _LEAF.findall(text)]
        self._set(first, text, sum(tokens for _, tokens in parts))
        self.parts[first] = parts

    def divided(self) -> list[tuple[str, int]]:
        """(text, tokens) of leaves of the usual size, without those that edits emptied."""
        held = zip(self.leaves, self.tokens[self.first :])
        return [part for leaf, own in enumerate(held) for part in self.parts.get(leaf, [own]) if part[0]]


LEAVES = "doc_id long, text string, leaf_characters array<int>, leaf_tokens array<int>"
EDITED = LEAVES + ", n_edits long, tokens_before long, tokens_after long, encoded_characters long"


def _word_encoder(tokenizer: str) -> TextEncoder:
    encode = encoder(tokenizer)
    if not encode.by_word:
        raise ValueError("counts can follow edits only with a tokenizer that splits at white space")
    return encode


def _lists(sizes: list[int], values: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def count_leaves(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text, leaf_characters, leaf_tokens) for every row of ``docs`` (doc_id, text): the table that edits apply to."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_encoder(tokenizer)
        for part, texts in text_chunks(batches):
            leaves = [_LEAF.findall(t.decode()) for t in texts]
            flat, sizes = [leaf for own in leaves for leaf in own], list(map(len, leaves))
            counts = encode.encode([leaf.encode() for leaf in flat])[1]
            columns = [part.column(0), pa.array(texts, pa.binary()).cast(pa.string()), _lists(sizes, list(map(len, flat))), _lists(sizes, counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "leaf_characters", "leaf_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, LEAVES)


def apply_edits(counted: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of ``counted``, a table of ``count_leaves`` or of this function, after ``edits``.

    ``edits`` has doc_id, edit (the order), start, length (in characters) and new_text.  Further
    columns: n_edits, tokens_before, tokens_after, and encoded_characters, those that the edits made
    necessary to encode again.
    """
    steps = edits.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.sort_array(F.collect_list(F.struct("edit", "start", "length", "new_text"))).alias("steps")
    )
    joined = counted.select("doc_id", "text", "leaf_characters", "leaf_tokens").join(steps, "doc_id", "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_encoder(tokenizer)
        for part, texts in text_chunks(batches):
            rows = []
            for text, sizes, tokens, todo in zip(texts, *(part.column(k).to_pylist() for k in (2, 3, 4))):
                before = sum(tokens)
                if not todo:
                    rows.append((text, sizes, tokens, 0, before, before, 0))
                    continue
                whole, ends = text.decode(), np.cumsum(sizes, dtype=np.int64).tolist()
                tree = CountTree([whole[a:b] for a, b in zip([0, *ends], ends)], tokens, encode)
                for step in todo:
                    tree.replace(step["start"] or 0, step["length"] or 0, step["new_text"] or "")
                leaves, tokens = zip(*tree.divided() or [("", 0)])
                rows.append(("".join(leaves).encode(), list(map(len, leaves)), list(tokens), len(todo), before, tree.tokens[1], tree.encoded))
            text, sizes, tokens, *counts = zip(*rows) if rows else [()] * 7
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (sizes, tokens)]
            columns = [part.column(0), pa.array(text, pa.binary()).cast(pa.string()), *lists, *(pa.array(c, pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in EDITED.split(", ")])

    return joined.mapInArrow(run, EDITED)


def count_after_edits(docs: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_edits, tokens_before, tokens_after, encoded_characters) for every row of ``docs`` (doc_id, text)."""
    edited = apply_edits(count_leaves(docs, tokenizer), edits, tokenizer)
    return edited.select("doc_id", "n_edits", "tokens_before", "tokens_after", "encoded_characters")
