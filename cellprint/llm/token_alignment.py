"""Alignment of the tokens that two tokenizers make of the same text.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece model. Each text is
encoded whole by both. Where tokens of both start with the same space, the text
is cut: these anchors lie at nearly every word, and no token of either side
crosses one. What lies between two anchors is a window, a pair of short id
sequences. The same windows come back all over a corpus, so each worker aligns a
window once and remembers the result by its ids.

A pair of ids is linked in a text where an A and a B token share bytes. How many
texts of the whole corpus link a pair is counted block by block: a block of
documents lists its distinct pairs once, the corpus-wide counts of just these
pairs are joined to it, and the sums of its documents follow from them. Only
distinct pairs of blocks are shuffled, never single links.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellprint.llm.store import saved

#: How the byte-level tokenizer splits texts before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that one block of documents holds; a longer document is a block of its own.
BLOCK_BYTES = 1_200_000
#: Blocks that are written to one file, and so read back at once.
BLOCKS_PER_FILE = 4
#: Text of a block that is encoded and cut into windows at a time.
PART_BYTES = 300_000
#: Windows that a worker remembers before it starts afresh.
MAX_WINDOWS = 120_000
#: Stands between the ids of A and B where a window is named by its ids.
BREAK = -1

_BLOCK = ("docs array<struct<id:{id},n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,"
          "n_windows:int>>, windows array<int>, sizes array<int>, links array<int>, pairs array<bigint>, n_docs array<int>")
_GROUPS = "array<struct<a:array<int>,b:array<int>>>"


@dataclass
class Aligner:
    """Both tokenizers and the windows aligned so far. ``ranks`` has the bytes
    and ids of A's tokens, ``model`` is the SentencePiece file."""

    ranks: dict[bytes, int]
    model: bytes
    #: Number of each window, by its A ids, BREAK and its B ids, in four bytes each.
    seen: dict[bytes, int] = field(default_factory=dict)
    #: Groups of each window, each followed by ';', and how many there are.
    texts: list[str] = field(default_factory=list)
    n_groups: array = field(default_factory=lambda: array("q"))
    #: Links of all windows, one after the other, and where each window's begin.
    links: array = field(default_factory=lambda: array("q"))
    starts: array = field(default_factory=lambda: array("q", [0]))

    @cached_property
    def encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def token_bytes(self) -> tuple[list[bytes], list[bytes]]:
        """Bytes of each id, for A and for B."""
        a = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            a[i] = token
        p = self.pieces
        b = [bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i)
             else p.id_to_piece(i).replace("▁", " ").encode() for i in range(p.get_piece_size())]
        return a, b

    @cached_property
    def sizes(self) -> list[np.ndarray]:
        """Length of each id's bytes, for A and for B."""
        return [np.array([len(t) for t in side]) for side in self.token_bytes]

    @cached_property
    def spaced(self) -> list[np.ndarray]:
        """Whether each id's bytes start with a space, for A and for B."""
        return [np.array([t[:1] == b" " for t in side]) for side in self.token_bytes]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text by A and B; none where one of them does not give the
        text back byte for byte."""
        if text:
            body = " " + text
            b = self.pieces.encode(text)
            # A has a token for every byte, so it never loses any.
            if b"".join(map(self.token_bytes[1].__getitem__, b)) == body.encode():
                return np.array(self.encoder.encode_ordinary(body), np.int32), np.array(b, np.int32)
        return np.zeros(0, np.int32), np.zeros(0, np.int32)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Alignment of two id sequences over the same bytes: the ends of their
        tokens, of the groups that end together, and of the stretches of bytes
        that lie in one token of each."""
        end_a, end_b = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b)))
        shared, groups = _merged(end_a, end_b)
        return end_a, end_b, groups, shared

    @cached_property
    def written(self) -> list[str]:
        """Each id as it is written in a group: A's with ',' or, as the last of
        a group, '|' after it, then B's with ',' or ';'."""
        return [f"{i}{sign}" for signs, size in zip((",|", ",;"), self.sizes) for sign in signs for i in range(len(size))]

    def learn(self, keys: Iterable[bytes], a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> None:
        """Align windows that were not seen before. Their ids, n_a and n_b of
        each, are laid end to end."""
        end_a, end_b, groups, shared = self.align(a, b)
        ends = end_a[np.cumsum(n_a) - 1]  # of the windows
        size_a, size_b = map(len, self.sizes)
        links = a[np.searchsorted(end_a, shared)].astype(np.int64) * size_b + b[np.searchsorted(end_b, shared)]
        group_a, group_b = np.searchsorted(groups, end_a), np.searchsorted(groups, end_b)
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        signed = np.concatenate((a + (groups[group_a] == end_a) * size_a, b + (groups[group_b] == end_b) * size_b + 2 * size_a))
        written = list(map(self.written.__getitem__, signed[order].tolist()))
        upto = np.cumsum(n_a + n_b).tolist()
        self.seen.update(zip(keys, range(len(self.texts), len(self.texts) + len(upto))))
        self.texts += ["".join(written[low:high]) for low, high in zip([0, *upto], upto)]
        self.n_groups.extend(np.diff(np.searchsorted(groups, ends, "right"), prepend=0).tolist())
        self.starts.extend((len(self.links) + np.searchsorted(shared, ends, "right")).tolist())
        self.links.frombytes(links.tobytes())

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Numbers of the windows of texts laid end to end, and where each starts
        in A. As each text starts with a space, so does a window."""
        starts = [np.cumsum(size[ids]) - size[ids] for size, ids in zip(self.sizes, (a, b))]
        _, anchors = _merged(*(at[spaced[ids]] for at, spaced, ids in zip(starts, self.spaced, (a, b))))
        from_a, from_b = (np.append(np.searchsorted(at, anchors), len(at)) for at in starts)
        n_a, n_b, n = np.diff(from_a), np.diff(from_b), np.arange(len(anchors) + 1)
        # A's ids, BREAK and B's ids of each window in turn, so that it is named by one slice.
        named = np.full(len(a) + len(b) + len(anchors), BREAK, np.int32)
        named[np.arange(len(a)) + np.repeat((from_b + n)[:-1], n_a)] = a
        named[np.arange(len(b)) + np.repeat(from_a[1:] + n[1:], n_b)] = b
        cuts, named = (4 * (from_a + from_b + n)).tolist(), named.tobytes()
        keys = [named[low:high] for low, high in zip(cuts, cuts[1:])]
        numbers = list(map(self.seen.get, keys))
        if new := {key: i for i, (key, n) in enumerate(zip(keys, numbers)) if n is None}:
            at = np.fromiter(new.values(), np.int64)
            self.learn(new, _stretches(a, from_a[at], n_a[at]), _stretches(b, from_b[at], n_b[at]), n_a[at], n_b[at])
            numbers = [self.seen[key] if n is None else n for key, n in zip(keys, numbers)]
        return numbers, from_a[:-1]

    def documents(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text: n_a, n_b, its number of windows, their numbers and the
        digest of its groups."""
        a, b = zip(*map(self.encode, texts))
        upto = np.cumsum([len(x) for x in a])
        numbers, at = self.windows(np.concatenate(a), np.concatenate(b)) if upto[-1] else ([], np.zeros(0, np.int64))
        low = 0
        for of_a, of_b, high in zip(a, b, np.searchsorted(at, upto).tolist()):
            groups = "".join(map(self.texts.__getitem__, numbers[low:high]))[:-1]
            yield (len(of_a), len(of_b), high - low, np.array(numbers[low:high], np.int64),
                   hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            low = high

    def block(self, ids: pa.Array, texts: list[str | None], kind: pa.StructType) -> list[pa.Array]:
        """One row that describes a block of documents; see _BLOCK."""
        if len(self.texts) > MAX_WINDOWS:
            self.seen.clear()
            self.texts.clear()
            self.n_groups, self.links, self.starts = array("q"), array("q"), array("q", [0])
        part = np.cumsum([len(t or "") for t in texts]) // PART_BYTES
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
        n_a, n_b, n_windows, numbers, digests = zip(*(x for i, k in zip(bounds, bounds[1:]) for x in self.documents(texts[i:k])))
        ends = np.cumsum(n_windows)
        distinct, windows = np.unique(np.concatenate(numbers), return_inverse=True)
        starts = np.array(self.starts, np.int64)
        size = starts[distinct + 1] - starts[distinct]
        links = _stretches(np.array(self.links, np.int64), starts[distinct], size)
        pairs, links = np.unique(links, return_inverse=True)
        # Each pair once per document that links it.
        n_pairs = max(len(pairs), 1)
        once = _distinct(np.repeat(np.arange(len(texts)), n_windows) * len(distinct) + windows)
        doc, window = np.divmod(once, max(len(distinct), 1))
        linked = _stretches(links, (np.cumsum(size) - size)[window], size[window])
        linked = _distinct(np.repeat(doc, size[window]) * n_pairs + linked) % n_pairs
        sums = [np.diff(np.concatenate(([0], np.cumsum(x[windows])))[ends], prepend=0)
                for x in (np.array(self.n_groups, np.int64)[distinct], size)]
        docs = pa.StructArray.from_arrays(
            [ids, *(pa.array(x, f.type) for x, f in zip((n_a, n_b, *sums, digests, n_windows), list(kind)[1:]))],
            fields=list(kind))
        lists = (windows, size, links, pairs, np.bincount(linked, minlength=len(pairs)))
        rows = (docs, *(pa.array(x, pa.int64() if x is pairs else pa.int32()) for x in lists))
        return [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in rows]


def _merged(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All values of two rising sequences, and those that both have."""
    both = np.sort(np.concatenate((a, b)), kind="stable")
    twice = both[1:] == both[:-1]
    return both[np.concatenate(([True], ~twice))[:len(both)]], both[1:][twice]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))[:len(values)]]


def _stretches(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of the values, one after the other."""
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return values[at + np.arange(len(at))]


def byte_tokens(path: str) -> dict[bytes, int]:
    """Bytes and ids of a byte-level BPE file, without its special tokens. Such
    files write each byte as a visible character: the printable ones as
    themselves, the others, in order, from U+0100 on."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items()
            if token not in special}


def _shared(spark: SparkSession, byte_bpe: str | None, piece_model: str | None):
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    # Two vocabularies, of fixed size.
    return spark.sparkContext.broadcast(
        Aligner(byte_tokens(byte_bpe or os.path.join(folder, "byte_bpe_50k.json")), model))


def token_groups(docs: DataFrame, text: str = "text", byte_bpe: str | None = None,
                 piece_model: str | None = None) -> DataFrame:
    """All columns of the documents with ``token_groups``, replacing a column of
    that name: the smallest groups of A and B ids that cover the same bytes, in
    order. Texts without tokens (see ``align_tokens``) have none."""
    aligner = _shared(docs.sparkSession, byte_bpe, piece_model)
    kept = docs.drop("token_groups")
    at = kept.columns.index(text)

    def groups(value: str | None) -> list[dict]:
        ids = aligner.value.encode(value)
        *ends, together, _ = aligner.value.align(*ids)
        parts = [np.split(x, np.searchsorted(end, together[:-1], "right")) for x, end in zip(ids, ends)]
        return [{"a": a, "b": b} for a, b in zip(*parts)] if len(together) else []

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))
        for batch in batches:
            found = pa.array([groups(t.as_py()) for t in batch.column(at)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "token_groups"])

    return kept.mapInArrow(of_batches, kept.select("*", F.lit(None).cast(_GROUPS).alias("token_groups")).schema)


def _blocks(docs: DataFrame, aligner) -> DataFrame:
    """Documents (id, text) as blocks."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_windows"]
        for batch in batches:
            types = [batch.column(0).type, *[pa.int64()] * 4, pa.string(), pa.int32()]
            kind = pa.struct(list(zip(names, types)))
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
            bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
            for low, high in zip(bounds, bounds[1:]):
                ids, texts = (column.slice(low, high - low) for column in batch.columns)
                row = aligner.value.block(ids, texts.to_pylist(), kind)
                yield pa.RecordBatch.from_arrays(row, ["docs", "windows", "sizes", "links", "pairs", "n_docs"])

    return docs.mapInArrow(of_batches, _BLOCK.format(id=docs.schema["id"].dataType.simpleString()))


def _with_sums(blocks: DataFrame) -> DataFrame:
    """Documents of the blocks with the sums over their links. ``found`` has, for
    each pair of the block, its count and whether no pair of its A id has more.
    Each block is a group, so that a worker holds one at a time."""
    def of_block(block: pa.Table) -> pa.Table:
        docs, windows, sizes, links, counts, best = (c[0].values for c in block.columns[1:])
        ends = np.cumsum(docs.field("n_windows").to_numpy(zero_copy_only=False))
        links, windows = (x.to_numpy(zero_copy_only=False) for x in (links, windows))
        upto = np.cumsum(sizes.to_numpy(zero_copy_only=False))
        sums = []
        for values in (best, counts):
            of_links = np.concatenate(([0], np.cumsum(values.to_numpy(zero_copy_only=False)[links])))
            of_windows = np.diff(of_links[upto], prepend=0)
            sums.append(np.diff(np.concatenate(([0], np.cumsum(of_windows[windows])))[ends], prepend=0))
        return pa.Table.from_arrays([*docs.flatten()[:-1], *(pa.array(x, pa.int64()) for x in sums)],
                                    [*(f.name for f in docs.type)][:-1] + ["n_best", "count_sum"])

    doc = blocks.select(F.inline("docs")).drop("n_windows").schema
    out = doc.add("n_best", "long").add("count_sum", "long")
    return blocks.select("block", "docs", "windows", "sizes", "links", "found.count", "found.best").groupBy(
        "block").applyInArrow(of_block, out)


def align_tokens(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", byte_bpe: str | None = None,
                 piece_model: str | None = None) -> DataFrame:
    """One row per document row: its id, n_a and n_b (tokens), n_groups, n_links
    (pairs of an A and a B token that share bytes), n_best (links whose pair is
    the most widespread of its A id, ties included), count_sum (sum over the
    links of the number of document rows that link the same ids) and
    groups_sha256 (digest of the groups, written ``a1,a2|b1;a3|b2,b3``).

    Both tokenizers read a space before the text. Texts that are null or empty,
    or that one of them does not give back byte for byte, have no tokens: all
    numbers are 0 and the digest is ''. Strings of special tokens are plain
    text. Long texts are read whole. Repeated rows count each. Other columns
    are ignored. The files default to those in TOKENIZER_DIR.
    """
    aligner = _shared(docs.sparkSession, byte_bpe, piece_model)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    blocks = _blocks(rows, aligner).withColumn("block", F.monotonically_increasing_id())
    blocks = saved(blocks, "token-blocks", BLOCKS_PER_FILE)
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("at", "p")).select(
        "block", "at", F.col("p.pairs").alias("pair"), F.col("p.n_docs").alias("n"))
    counts = listed.groupBy(F.col("pair").alias("counted")).agg(F.sum("n").alias("count"))
    n_b = len(aligner.value.sizes[1])
    counts = counts.withColumn("a", F.expr(f"counted div {n_b}"))
    # At most one row per token of A.
    top = F.broadcast(counts.groupBy(F.col("a").alias("of")).agg(F.max("count").alias("top")))
    ranked = counts.join(top, F.col("a") == F.col("of")).select(
        "counted", "count", (F.col("count") == F.col("top")).cast("long").alias("best"))
    found = listed.join(ranked, F.col("pair") == F.col("counted")).groupBy(F.col("block").alias("in")).agg(
        F.array_sort(F.collect_list(F.struct("at", "count", "best"))).alias("found"))
    out = _with_sums(blocks.join(found, F.col("block") == F.col("in"), "left").withColumn(
        "found", F.coalesce("found", F.array().cast(found.schema["found"].dataType))))
    return out.select(F.col("id").alias(doc_id), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                      "groups_sha256")
