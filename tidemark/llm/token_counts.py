"""Token counts that follow edits without encoding a text again.

A text is cut before white space that follows other characters.  The byte-pair
encoder's split pattern never joins text across such a place, so the parts can
be encoded on their own and their counts added up.  The counts are kept per
document as the leaves of a segment tree, beside the parts' lengths.  An edit
finds its leaves by descending the tree, encodes only the text under them and
corrects the sums above them.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS = "byte_bpe_50k.tiktoken"
# Least characters of a leaf.
LEAF = 512

TREE = "struct<chars array<int>, tokens array<int>>"
UPDATED = "struct<tree struct<chars array<int>, tokens array<int>>, tokens int, encoded_chars int>"
_SPACE_AFTER_TEXT = re.compile(r"(?<=\S)\s")


class Counter:
    """Counts the tokens of a text that needs no context."""

    def __init__(self, ranks: bytes):
        pairs = dict((base64.b64decode(a), int(b)) for a, b in map(bytes.split, ranks.splitlines()) if a)
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={})

    def __call__(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text)) if text else 0


def leaves(text: str, least: int = LEAF) -> list[str]:
    """The text in parts of at least ``least`` characters that are encoded independently."""
    out, start = [], 0
    while cut := _SPACE_AFTER_TEXT.search(text, start + least):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class SegmentTree:
    """Sums of the leaves' characters and tokens; node 1 is the root, leaves are the last half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.half = chars, tokens, len(chars) // 2

    @classmethod
    def of_leaves(cls, found: list[tuple[int, int]]) -> SegmentTree:
        half = 1 << (max(1, len(found)) - 1).bit_length()
        tree = cls(*([0] * half + [leaf[i] for leaf in found] + [0] * (half - len(found)) for i in (0, 1)))
        for node in range(half - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character and the position where the leaf starts."""
        node, start = 1, 0
        while node < self.half:
            node *= 2
            if position - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.half, start

    def replace(self, first: int, last: int, found: list[tuple[int, int]]) -> SegmentTree:
        """The tree with leaves ``first`` to ``last`` replaced; sums change on their paths only,
        unless there are more leaves than before."""
        room = last - first + 1
        if len(found) > room:
            old = [(c, t) for c, t in zip(self.chars[self.half :], self.tokens[self.half :], strict=True)]
            return SegmentTree.of_leaves([leaf for leaf in [*old[:first], *found, *old[last + 1 :]] if leaf[0]])
        nodes = set()
        for i, (c, t) in enumerate([*found, *[(0, 0)] * (room - len(found))]):
            node = self.half + first + i
            self.chars[node], self.tokens[node] = c, t
            nodes.add(node // 2)
        while nodes - {0}:
            for node in nodes - {0}:
                self._add_up(node)
            nodes = {node // 2 for node in nodes}
        return self


def build(text: str, count: Counter) -> SegmentTree:
    return SegmentTree.of_leaves([(len(p), count(p)) for p in leaves(text)])


def edit(text: str, tree: SegmentTree, start: int, end: int, new: str, count: Counter) -> tuple[str, SegmentTree, int]:
    """Replace ``text[start:end]``: the new text, its tree and how many characters were encoded.

    The characters beside the edit decide whether its ends are still places to
    cut at, so their leaves are encoded as well.
    """
    edited = text[:start] + new + text[end:]
    size = tree.chars[1]
    if not size:
        return edited, build(edited, count), len(edited)
    first, begin = tree.find(max(0, start - 1))
    last, last_start = tree.find(min(size - 1, end))
    stop = last_start + tree.chars[tree.half + last] + len(edited) - len(text)
    part = edited[begin:stop]
    return edited, tree.replace(first, last, [(len(p), count(p)) for p in leaves(part)]), len(part)


def apply_edits(text: str, tree: SegmentTree, edits: list[dict], count: Counter) -> tuple[str, SegmentTree, int]:
    """Make all edits, whose positions refer to the text as it was.

    Positions are kept inside the text; where edits overlap, the one that
    starts later keeps its place.  A null replacement deletes.
    """
    limit, encoded = len(text), 0
    known = [e for e in edits if e["start"] is not None and e["end"] is not None]
    for e in sorted(known, key=lambda e: (e["start"], e["end"], e["text"] or ""), reverse=True):
        start = min(max(0, e["start"]), limit)
        text, tree, n = edit(text, tree, start, min(max(start, e["end"]), limit), e["text"] or "", count)
        limit, encoded = start, encoded + n
    return text, tree, encoded


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """A vocabulary file; the folder defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_functions(spark: SparkSession, ranks: bytes):
    """Two column functions that count with the given vocabulary.

    ``build(text)`` gives a text's tree; the tokens are in its node 1.
    ``update(text, tree, edits)`` gives the edited text's tree and tokens, and
    how many characters were encoded for it.  Null texts count as empty.
    """
    shared = spark.sparkContext.broadcast(ranks)
    ready: list[Counter] = []

    def counter() -> Counter:
        if not ready:
            ready.append(Counter(shared.value))
        return ready[0]

    def plain(tree: SegmentTree) -> dict:
        return {"chars": tree.chars, "tokens": tree.tokens}

    tree_type = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])

    def trees(texts: pa.Array) -> pa.Array:
        return pa.array([plain(build(t.as_py() or "", counter())) for t in texts], tree_type)

    def updates(texts: pa.Array, old: pa.Array, edits: pa.Array) -> pa.Array:
        out = []
        for text, tree, changes in zip(texts, old, edits, strict=True):
            known = SegmentTree(**tree.as_py())
            _, new, encoded = apply_edits(text.as_py() or "", known, changes.as_py() or [], counter())
            out.append({"tree": plain(new), "tokens": new.tokens[1], "encoded_chars": encoded})
        return pa.array(out, pa.struct([("tree", tree_type), ("tokens", pa.int32()), ("encoded_chars", pa.int32())]))

    trees.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    updates.__annotations__ = {"texts": pa.Array, "old": pa.Array, "edits": pa.Array, "return": pa.Array}
    return F.arrow_udf(trees, TREE), F.arrow_udf(updates, UPDATED)


def tokens(tree: Column) -> Column:
    """The tokens of a whole text, by its tree."""
    return F.element_at(tree["tokens"], 2)
