"""SentencePiece encoding and decoding.

The model's vocabulary (pieces, merge scores and byte pieces) is read once and
sent to the executors; the algorithm runs on texts where they lie, without a
shuffle. No piece crosses from a word into the next word's leading space, so a
text is encoded word by word, and each worker remembers the words it has seen.
New words of a batch are encoded together: they start as single characters, and
in each round every word joins the neighbouring pair that forms its best-scored
piece, leftmost first, until no pair forms a piece. Characters outside the
vocabulary become byte pieces, so decoding restores every text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a space inside pieces.
SPACE = "▁"
#: A word with the spaces before it.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Words a worker remembers before it starts afresh.
MAX_WORDS = 500_000
#: Texts encoded together.
BATCH_ROWS = 1_000
#: Rank of a pair that forms no piece.
NO_JOIN = np.iinfo(np.int64).max


@dataclass
class Pieces:
    """A vocabulary: ids of the pieces and of the byte pieces, the text of each
    id, and the table of joins: pair keys in order with rank and joined id."""

    ids: dict[str, int]
    byte_ids: list[int]
    texts: list[bytes]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    seen: dict[str, bytes] = field(default_factory=dict)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined id of each pair; NO_JOIN where it forms no piece."""
        keys = np.where((left >= 0) & (right >= 0), left * len(self.texts) + right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        return np.where(found, self.pair_ranks[at], NO_JOIN), self.pair_ids[at]

    def learn(self, words: list[str]) -> None:
        """Encode words that were not seen before."""
        # A character that is no piece is kept as -1 - code point.
        known = {c: self.ids.get(c, -1 - ord(c)) for c in set("".join(words))}
        ids = np.array([known[c] for w in words for c in w], np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank, joined = np.full(len(ids), NO_JOIN), np.zeros(len(ids), np.int64)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner], joined[inner] = self.ranks(ids[inner], ids[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            size = np.diff(np.append(first, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            if (over := best == NO_JOIN).any():
                done.append((word[over], ids[over]))
                left = ~over
                ids, word, rank, joined, best = ids[left], word[left], rank[left], joined[left], best[left]
            at = np.flatnonzero(rank == best)
            at = at[np.concatenate(([True], word[at[1:]] != word[at[:-1]]))] if len(at) else at
            ids[at] = joined[at]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            at -= np.arange(len(at))  # where the joined pieces are once the others are gone
            ids, word, rank, joined = ids[stays], word[stays], rank[stays], joined[stays]
            for left in (at, at[at > 0] - 1):
                last = (left + 1 == len(ids))
                inside = np.zeros(len(left), bool)
                inside[~last] = word[left[~last]] == word[left[~last] + 1]
                rank[left] = NO_JOIN
                rank[left[inside]], joined[left[inside]] = self.ranks(ids[left[inside]], ids[left[inside] + 1])
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        ids = ids[order]
        flat, low = ids.astype("<i4").tobytes(), 0
        raw = np.bincount(word[order][ids < 0], minlength=len(words)).tolist()
        for w, high, unknown in zip(words, ends, raw):
            part = flat[4 * low:4 * high]
            if unknown:
                part = np.array([i for p in ids[low:high].tolist() for i in (
                    [p] if p >= 0 else [self.byte_ids[b] for b in chr(-1 - p).encode()])], "<i4").tobytes()
            self.seen[w], low = part, high

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.seen) > MAX_WORDS:
            self.seen.clear()
        if new := set().union(*words).difference(self.seen):
            self.learn(list(new))
        found = [b"".join(map(self.seen.__getitem__, w)) for w in words]
        ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))

    @cached_property
    def text_bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all ids, one after the other, with the start and size of each."""
        size = np.array([len(t) for t in self.texts], np.int32)
        return np.frombuffer(b"".join(self.texts), np.uint8), np.cumsum(size, dtype=np.int32) - size, size

    def decode(self, lists: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids, without the space that encoding puts
        before it; bytes that are no UTF-8 become U+FFFD."""
        body, starts, sizes = self.text_bytes
        ids = lists.flatten().to_numpy()
        size = sizes[ids]
        # Where each byte of the texts is found in ``body``.
        upto = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
        at = np.repeat((starts[ids] - upto[:-1]).astype(np.int32), size)
        at += np.arange(len(at), dtype=np.int32)
        flat = body[at].tobytes()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        cuts = upto[ends].tolist()
        return pa.array([flat[a:b].decode("utf-8", "replace")[1:] for a, b in zip([0, *cuts], cuts)], pa.string())


def load_pieces(model_path: str) -> Pieces:
    """The vocabulary of a merge-based model with byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids, byte_ids, texts = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            ids[piece] = i
            texts.append(piece.replace(SPACE, " ").encode())
    # The best score has rank 0; equal scores share a rank.
    order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in ids.values()}, reverse=True))}
    joins = sorted(
        (ids[p[:k]] * len(texts) + ids[p[k:]], order[model.get_score(i)], i)
        for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
    return Pieces(ids, byte_ids, texts, *(np.array(x, np.int64) for x in zip(*joins)))


def _shared(spark: SparkSession, model_path: str | None):
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return spark.sparkContext.broadcast(load_pieces(path))  # a vocabulary, of fixed size


def _mapped(rows: DataFrame, source: str, into: str, kind: str,
            convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """The rows with ``convert`` of the source column added as ``into``."""
    kept = rows.drop(*({into} - {source}))
    at = kept.columns.index(source)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(low, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, convert(part.column(at))], [*part.schema.names, into])

    return kept.mapInArrow(of_batches, kept.select("*", F.lit(None).cast(kind).alias(into)).schema)


def encode(docs: DataFrame, text: str = "text", model_path: str | None = None) -> DataFrame:
    """All columns of the documents with piece_ids added, replacing a column of
    that name. Null and empty texts have no pieces. The character that stands
    for a space is read as one, as the model does. The model defaults to the
    one in TOKENIZER_DIR."""
    pieces = _shared(docs.sparkSession, model_path)
    return _mapped(docs, text, "piece_ids", "array<int>",
                   lambda texts: pieces.value.encode(texts.to_pylist()))


def decode(encoded: DataFrame, ids: str = "piece_ids", into: str = "decoded",
           model_path: str | None = None) -> DataFrame:
    """All columns with the text of the ids added as ``into``, replacing a column
    of that name. No ids, or null, give an empty text."""
    pieces = _shared(encoded.sparkSession, model_path)

    return _mapped(encoded, ids, into, "string", lambda lists: pieces.value.decode(lists))
