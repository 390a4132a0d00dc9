"""Periodic runs, similar documents and token alignment against brute-force
versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellprint.llm import minhash, periodic_runs, token_alignment

#: Documents with further columns named like those the operators use inside.
DOCS = "doc_id long, text string, id string, cls string, runs string, docs int, c0 int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z", 1, 2) for i, t in enumerate(texts)], DOCS).repartition(3)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# --- periodic runs -------------------------------------------------------------


def runs_by_trial(w):
    """Every period and start tried in turn."""
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            if w[i] != w[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            length = j - i + q
            shorter = any(w[i:i + length - g] == w[i + g:i + length] for g in range(1, q))
            if length >= max(6, 4 * q) and not shorter:
                found.append((i, length, q))
            i = j
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_trial():
    rng = random.Random(5)
    for _ in range(3000):
        letters = rng.choice([1, 2, 3, 5, 50])
        w = [rng.randrange(letters) for _ in range(rng.choice([0, 5, 6, 20, 60]))]
        for _ in range(rng.randrange(3)):
            period = [rng.randrange(letters) for _ in range(rng.randint(1, 9))]
            w[len(w) // 2:len(w) // 2] = (period * 9)[:rng.randint(1, 9 * len(period))]
        assert periodic_runs.periodic_runs(np.array(w, np.int64)) == runs_by_trial(w)


def test_collapsed_texts(spark):
    long = "buy now " * 50_000
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "x buy\tnow buy now buy now buy now y", long, long]
    got = {r["doc_id"]: r for r in periodic_runs.find_runs(table(spark, texts)).collect()}
    assert set(got[0].asDict()) == {"doc_id", "text", "id", "cls", "docs", "c0", "runs", "collapsed"}
    assert [got[i]["collapsed"] for i in range(8)] == ["", "", "", "a a a a a", "a", "x buy now y", "buy now", "buy now"]
    assert [tuple(r) for r in got[5]["runs"]] == [(1, 8, 2)]
    assert [tuple(r) for r in got[6]["runs"]] == [(0, 100_000, 2)] == [tuple(r) for r in got[7]["runs"]]
    assert periodic_runs.find_runs(table(spark, texts).limit(0)).collect() == []


# --- similar documents ----------------------------------------------------------


def groups_by_trial(texts, percent=85):
    """Every pair of texts compared."""
    sets = []
    for t in texts:
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def edited_copies(rng, sizes):
    """Texts of given lengths, each in several copies with a few words changed."""
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for size in sizes:
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(rng.choice([1, 2, 12, 25])):
            w = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
                w[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(w))
    return texts


def test_similar_groups_equal_those_found_by_trial(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a b c", "A B\tc", "a b c d", "x y z w v", "X y z w v", *edited_copies(rng, [6, 30, 60, 90, 200, 400])]
    rng.shuffle(texts)
    got = minhash.similar_groups(table(spark, texts))
    assert sorted(map(tuple, got.collect())) == groups_by_trial(texts)
    assert minhash.similar_groups(table(spark, texts).limit(0)).collect() == []


def test_similar_groups_of_repeated_and_null_ids(spark):
    a, b = edited_copies(random.Random(4), [40])[0], "one two three four five six"
    docs = spark.createDataFrame([(3, a), (3, a), (None, a), (None, b), (7, None), (None, None)], "doc_id long, text string")
    got = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in minhash.similar_groups(docs).collect()), key=repr)
    assert got == sorted([(3, 3, True), (3, 3, True), (None, 3, False), (None, None, True), (7, 7, True), (None, None, True)], key=repr)


# --- token alignment --------------------------------------------------------------


@pytest.fixture(scope="module")
def tokenizers():
    """Both tokenizers as their own libraries run them: text to (id, bytes) lists."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bytes_of = {i: t for t, i in token_alignment.byte_tokens(os.path.join(folder, "byte_bpe_50k.json")).items()}

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    return (lambda t: [(i, bytes_of[i]) for i in a.encode(" " + t, add_special_tokens=False).ids],
            lambda t: [(i, piece(i)) for i in b.encode(t)])


def alignment_by_trial(texts, tokenizers):
    """Every token compared with every other by its place in the text."""
    rows, spread = [], Counter()
    for text in texts:
        sides = [encode(text) if text else [] for encode in tokenizers]
        if text and any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            sides = [[], []]
        spans = []
        for side in sides:
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(e - len(t), e, i) for e, (i, t) in zip(ends, side)])
        groups, links, low = [], [], 0
        for end in sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]}):
            a, b = ([s for s in side if low <= s[0] < end] for side in spans)
            groups.append("|".join(",".join(str(s[2]) for s in side) for side in (a, b)))
            links += [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
            low = end
        spread.update(set(links))
        rows.append((len(sides[0]), len(sides[1]), groups, links))
    top = defaultdict(int)
    for (a, _), n in spread.items():
        top[a] = max(top[a], n)
    return [(i, n_a, n_b, len(groups), len(links), sum(spread[x] == top[x[0]] for x in links), sum(spread[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (n_a, n_b, groups, links) in enumerate(rows)]


ODD_TEXTS = [
    "", None, " ", "  a  b", "a\n\n b\tc\r\n", "▁x y", "<|endoftext|> <s> </s> <unk>", "é ñ 漢字 🎉🎉 a", "x" * 3000,
    "don't we'll    q　z", "\x00 \x01", "tokens align " * 500, "ａｂ ﬁ", " lead", "trail ", "0123 45.6%", "tokens align", "tokens align",
]


def test_alignment_equals_that_found_by_trial(spark, tokenizers):
    got = token_alignment.align_tokens(table(spark, ODD_TEXTS))
    assert sorted(map(tuple, got.collect())) == alignment_by_trial(ODD_TEXTS, tokenizers)
    assert token_alignment.align_tokens(table(spark, ODD_TEXTS).limit(0)).collect() == []


def test_token_groups_hold_the_digested_ids(spark, tokenizers):
    grouped = token_alignment.token_groups(table(spark, ODD_TEXTS))
    assert grouped.columns == [*table(spark, [""]).columns, "token_groups"]
    written = F.array_join(F.transform("token_groups", lambda g: F.concat(
        F.concat_ws(",", g["a"].cast("array<string>")), F.lit("|"),
        F.concat_ws(",", g["b"].cast("array<string>")))), ";")
    got = {r[0]: r[1] for r in grouped.select("doc_id", F.when(F.size("token_groups") > 0, F.sha2(written, 256)).otherwise("")).collect()}
    assert got == {r[0]: r[-1] for r in alignment_by_trial(ODD_TEXTS, tokenizers)}
