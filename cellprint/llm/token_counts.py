"""Token counts that follow edits.

A text is cut into leaves of a few hundred characters at places where a token
must begin, so the leaves' token counts add up to the text's. The counts are
the leaves of a segment tree kept with the document. After an edit only the
leaves it touches, with the characters next to it, are encoded again, and the
sums above them are updated.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two other characters: a token starts there.
TOKEN_START = re.compile(r"(?<=\S) (?=\S)")
LEAF_CHARS = 512

Encoder = Callable[[str], int]


def encoder(ranks_file: bytes) -> Encoder:
    """Function counting the tokens of a text, from the content of a rank file."""
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks_file.splitlines())}
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: len(encode(text))


def leaves_of(text: str) -> list[str]:
    """The text in leaves of at least LEAF_CHARS characters, but for the last."""
    cuts = [0]
    while found := TOKEN_START.search(text, cuts[-1] + LEAF_CHARS):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def build_tree(counts: list[int]) -> list[int]:
    """Segment tree of the counts: the root is at 1, leaf k at len // 2 + k."""
    size = 1 << max(0, len(counts) - 1).bit_length()
    tree = [0] * size + counts + [0] * (size - len(counts))
    for at in range(size - 1, 0, -1):
        tree[at] = tree[2 * at] + tree[2 * at + 1]
    return tree


def set_leaf(tree: list[int], leaf: int, count: int) -> None:
    at = len(tree) // 2 + leaf
    change = count - tree[at]
    while at and change:
        tree[at] += change
        at //= 2


def apply_edits(text: str, leaf_chars: list[int], tree: list[int], edits: list[dict],
                count: Encoder) -> tuple[str, list[int], list[int], int]:
    """Edited text, its leaf lengths and tree, and the characters encoded again."""
    starts = [0]
    for n in leaf_chars:
        starts.append(starts[-1] + n)
    leaves = [text[a:b] for a, b in zip(starts, starts[1:])]
    tree, encoded = list(tree), 0

    def leaf_at(place: int) -> int:
        return min(bisect_right(starts, max(0, place)) - 1, len(leaves) - 1)

    # From the last edit to the first, so that offsets before an edit still hold.
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
        low, high = leaf_at(edit["start"] - 2), leaf_at(edit["end"])
        region = "".join(leaves[low:high + 1])
        a, b = edit["start"] - starts[low], edit["end"] - starts[low]
        leaves[low] = region[:a] + edit["replacement"] + region[b:]
        set_leaf(tree, low, count(leaves[low]))
        encoded += len(leaves[low])
        for k in range(low + 1, high + 1):
            leaves[k] = ""
            set_leaf(tree, k, 0)
    return "".join(leaves), [len(x) for x in leaves], tree, encoded


def _ranks(spark: SparkSession, ranks_path: str | None):
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())  # a vocabulary, of fixed size


def count_tokens(docs: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """All columns of the documents with n_tokens, leaf_chars and token_tree
    added, replacing columns of these names. Null and empty texts have 0 tokens
    and one empty leaf. The rank file defaults to the one in TOKENIZER_DIR."""
    ranks = _ranks(docs.sparkSession, ranks_path)
    kept = docs.drop("n_tokens", "leaf_chars", "token_tree")
    at = kept.columns.index(text)
    ints = pa.list_(pa.int32())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(ranks.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                leaves = [leaves_of(x.as_py() or "") for x in part.column(at)]
                trees = [build_tree([count(x) for x in found]) for found in leaves]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([t[1] for t in trees], pa.int64()),
                     pa.array([[len(x) for x in found] for found in leaves], ints), pa.array(trees, ints)],
                    [*part.schema.names, "n_tokens", "leaf_chars", "token_tree"])

    ints_column = F.array().cast("array<int>")
    return kept.mapInArrow(of_batches, kept.select(
        "*", F.lit(0).cast("long").alias("n_tokens"), ints_column.alias("leaf_chars"),
        ints_column.alias("token_tree")).schema)


def recount_edited(counted: DataFrame, edits: str = "edits", text: str = "text",
                   ranks_path: str | None = None) -> DataFrame:
    """The output of ``count_tokens`` after the edits in an array column of
    (start, end, replacement), which is dropped: text, n_tokens, leaf_chars and
    token_tree are those of the edited text; encoded_chars tells how much was
    encoded again.

    Edits are character offsets into the text before any of them and must not
    overlap. A row with null or no edits stays as it is; a null text is edited
    as an empty one.
    """
    ranks = _ranks(counted.sparkSession, ranks_path)
    kept = counted.drop("encoded_chars")
    names = [c for c in kept.columns if c != edits]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(ranks.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                columns = {n: part.column(i) for i, n in enumerate(part.schema.names)}
                rows = zip(*(columns[n].to_pylist() for n in (text, "leaf_chars", "token_tree", edits)))
                done = [apply_edits(t or "", c, k, e, count) if e else (t, c, k, 0) for t, c, k, e in rows]
                new = dict(zip((text, "leaf_chars", "token_tree", "encoded_chars"), zip(*done)))
                new["n_tokens"] = [tree[1] for tree in new["token_tree"]]
                columns |= {n: pa.array(v, pa.int64() if n == "encoded_chars" else columns[n].type)
                            for n, v in new.items()}
                yield pa.RecordBatch.from_arrays([columns[n] for n in [*names, "encoded_chars"]],
                                                 [*names, "encoded_chars"])

    return kept.mapInArrow(of_batches, kept.select(*names, F.lit(0).cast("long").alias("encoded_chars")).schema)
