"""Word, passage, duplicate, quality and language operators against
brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

from cellprint.llm import (
    components,
    decontaminate,
    language_id,
    license_scan,
    quality_rules,
    repeated_passages,
    simhash,
)

DOCS = "doc_id long, text string, id string, hash string, at int, w string, doc string, body string"


def table(spark, texts, extra=("x", "y", 1, "z", "d", "b")):
    """Documents with ids from 0 and columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, *extra) for i, t in enumerate(texts)], DOCS).repartition(3)


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_id(df):
    return {r["doc_id"]: r.asDict() for r in df.collect()}


LICENSES = [
    "Under CC-BY or cc by; All rights reserved. General Public License",
    "licensed under the apache fine license, version 2.0", "cc", "", None, "by cc by cc by", "ÇC BY",
    "Released under the MIT License.", "all rights all rights reserved " * 300,
]


def test_license_places(spark):
    got = by_id(license_scan.scan_licenses(table(spark, LICENSES)))
    assert len(got) == len(LICENSES)
    for i, text in enumerate(LICENSES):
        w = words(text)
        places = [(k, label) for label, phrase in license_scan.BASE_PHRASES for p in [phrase.split()]
                  for k in range(len(w)) if w[k:k + len(p)] == p]
        r = got[i]
        assert (r["n_words"], r["n_base"]) == (len(w), len(places))
        assert r["base_labels"] == ",".join(sorted({x for _, x in places}))
        assert r["first_word"] == min((k for k, _ in places), default=None)
        assert r["last_word"] == max((k for k, _ in places), default=None)
        assert 0 <= r["score"] <= 1
    assert got[1]["labels"] == "apache-2.0"  # one word put in
    assert got[7]["labels"] == "mit"


def test_licence_phrases_with_one_edit(spark):
    cases = {
        "Licensed under the MIT License": "mit", "x released under the very MIT license y": "mit",
        "Licensed under Apache License, Version 2.0": "apache-2.0", "Licensed under the Apache Licence, Version 2.0.": "apache-2.0",
        "available under CC BY NC": "cc-by,cc-by-nc", "licensed under a CC BY SA": "cc-by,cc-by-sa", "under cc by sa": "cc-by,cc-by-sa",
        "released under the BSD license": "", "see the MIT license": "", "licensed under cc by nd": "cc-by",
        "subject to the terms of the Mozilla Public License, v. 1.0": "", "licensed under the apache license version 1 0": "",
    }
    got = by_id(license_scan.scan_licenses(table(spark, list(cases))))
    assert {t: got[i]["labels"] for i, t in enumerate(cases)} == cases


def test_contamination_matches_brute_force(spark):
    rng = random.Random(3)
    vocab = ["ab", "Cd", "é", "É", "x1", "the", "of"]
    items = [" ".join(rng.choices(vocab, k=k)) for k in (3, 10, 11, 14, 25)] + ["", None, "..."]
    items += [items[3]]
    texts = [" ".join(part for _ in range(rng.randint(0, 5)) for part in (
        rng.choice(items) or "", " ".join(rng.choices(vocab, k=rng.randint(0, 9))))) for _ in range(60)] + [None, "", "ab"]
    item_rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = by_id(decontaminate.find_contamination(table(spark, texts), item_rows))
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for n, item in enumerate(items):
            v = words(item)
            size = min(10, len(v))
            windows = {tuple(v[k:k + size]) for k in range(len(v) - size + 1)} if v else set()
            for k in range(len(w) - size + 1):
                if size and tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(n))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["item_ids"]) == (len(w), len(hit), sorted(found)), text
    clean = {r["doc_id"] for r in decontaminate.drop_contaminated(table(spark, texts), item_rows).collect()}
    assert clean == {i for i in got if not got[i]["n_hit"]}


def test_larger_item_sets_are_looked_up_in_parts(spark, monkeypatch):
    items = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, "one two three"), (3, "l m n o p q r s t u v w x")],
                                  "item_id long, text string")
    docs = table(spark, ["z a b c d e f g h i j y", "a b c"])
    expected = by_id(decontaminate.find_contamination(docs, items))
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_WINDOWS", -(-decontaminate.item_windows(items).count() // 3))
    assert by_id(decontaminate.find_contamination(docs, items)) == expected
    assert expected[0]["n_hit"] == 10


def brute_repeats(rows, size=repeated_passages.PASSAGE):
    counts, bodies = Counter(), [(i, (t or "").encode()) for i, t in rows]
    for _, b in bodies:
        counts.update(b[k:k + size] for k in range(len(b) - size + 1))
    out = []
    for i, b in bodies:
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if counts[b[k:k + size]] > 1:
                gone[k:k + size] = b"\1" * size
        kept = bytes(x for x, y in zip(b, gone) if not y)
        spans = sum(1 for k in range(len(b)) if gone[k] and not (k and gone[k - 1]))
        out.append((i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def repeat_rows():
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [text(n) for n in (150, 199, 200, 201, 260, 400, 1500)]
    rows = [(i, "".join(rng.choice([text(rng.randint(0, 300)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 40):]])
                        for _ in range(rng.randint(0, 6)))) for i in range(80)]
    rows += [(200, "a" * 199), (201, "a" * 200), (202, "b" * 201), (203, "ab" * 150), (204, "abc" * 1000), (205, None),
             (206, ""), (207, passages[-1]), (207, passages[-1]), (None, text(500)), (None, text(300)), (300, "c" * 5000),
             (301, text(300) + "q" * 250 + text(100)), (302, "q" * 210)]
    return rows


def test_repeated_passages_match_brute_force(spark):
    rows = repeat_rows()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, doc string, body string").repartition(4)
    report = repeated_passages.repeat_report(docs)
    assert sorted((tuple(r) for r in report.collect()), key=repr) == brute_repeats(rows)
    left = repeated_passages.remove_repeats(docs)
    assert left.columns == docs.columns
    kept = left.collect()
    assert len(kept) == len(rows) and {r["doc"] for r in kept} == {"x"}
    sizes = {i: n - gone for i, n, gone, *_ in brute_repeats(rows)}
    assert all(len((r["text"] or "").encode()) <= sizes[r["doc_id"]] for r in kept if r["doc_id"] is not None)


def test_halves_of_characters_go(spark):
    rng = random.Random(9)
    shared = "".join(rng.choices("abcdef", k=230))
    # The passage ends with the first byte of a character that differs in its second.
    docs = spark.createDataFrame([(1, shared + "\u00e9"), (2, "\ufffdx" + shared + "\u00e8")], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeats(docs).collect()}
    assert kept == {1: "", 2: "\ufffdx"}


def brute_print(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return 0
    shingles = [" ".join(w[k:k + 4]) for k in range(max(1, len(w) - 3))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join("".join(rng.choices("abcdeÉ", k=4)) for _ in range(300)) for _ in range(6)]
    texts = [b if k == 0 else b.replace(b[40 * k:40 * k + 9], "new") for b in base for k in range(8)] + [None, "", " \n", "A b", "a B"]
    got = by_id(simhash.near_duplicates(table(spark, texts)))
    prints = [brute_print(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            for k, q in enumerate(prints):
                if (p ^ q).bit_count() <= 4:
                    group[i] = group[k] = min(group[i], group[k])
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 5
    kept = simhash.keep_first(table(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(group)


def test_links_within_four_bits_are_all_found(spark):
    rng = random.Random(2)
    values = []
    for _ in range(40):
        v = rng.getrandbits(64)
        values += [v] + [v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 3, 4, 5)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    got = {tuple(r) for r in simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()}
    mask = (1 << 64) - 1
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) & mask).bit_count() <= 4}


def test_components_of_paths_hubs_and_nothing(spark):
    links = [(k, k + 1) for k in range(30, 90)] + [(500, k) for k in range(501, 560)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    got = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 30 for k in range(30, 91)} | {k: 500 for k in range(500, 560)} | {8: 8, 9: 8}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(4)
    texts = ["\n".join(" ".join(rng.choices(["a", "bé", "#c", "d|"], k=rng.choice([0, 1, 3, 12]))) for _ in range(rng.randint(0, 12)))
             for _ in range(60)] + [None, "", " \n\t\n", "one two three four five six seven eight nine " * 4, "x y"]
    got = {r["id"]: r for r in quality_rules.text_statistics(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {p for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for p in range(k, k + 8)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_symbols"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rules_reject_what_labels_call_poor(spark):
    rng = random.Random(6)
    text = lambda mark: " ".join("".join(rng.choices("abcdefgh", k=5)) + mark for _ in range(60))
    texts = [text("***" if i % 4 == 0 else "") for i in range(400)] + [text("") + " a & b", "short", None]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = by_id(quality_rules.judge(table(spark, texts), labels))
    assert all(got[i]["kept"] == (i % 4 != 0) for i in range(400))
    assert got[400]["kept"] and not got[401]["kept"] and got[402]["base_failed"]
    unlabelled = by_id(quality_rules.judge(table(spark, texts[:8]), labels.limit(0)))
    assert all(r["kept"] for r in unlabelled.values())


def test_rare_kinds_of_poor_texts_get_a_rule(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    good = lambda: " ".join(rng.choices([word() for _ in range(rng.randint(80, 400))], k=60))
    repeating = lambda: " ".join(rng.choices([word() for _ in range(8)], k=60))
    texts = [repeating() if i % 75 == 0 else good() + " ***" * 20 * (i % 10 == 1) for i in range(900)]
    poor = {i for i in range(900) if i % 75 == 0 or i % 10 == 1}
    labels = spark.createDataFrame([(i, int(i not in poor)) for i in range(900)], "doc_id long, quality int")
    got = by_id(quality_rules.judge(table(spark, texts), labels))
    assert not any(r["base_failed"] for r in got.values())
    assert {i for i, r in got.items() if not r["kept"]} == poor


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    parts = {"aa": ["lor", "em", "ip"], "bb": ["zat", "kö", "uß"], "cc": ["жи", "ма", "то"]}
    make = lambda k: " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30))
    train = spark.createDataFrame([(make(k), k) for k in parts for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    prototypes = language_id.train_prototypes(train)
    assert set(prototypes) == set(parts)
    tests = [(make(k), k) for k in parts for _ in range(20)]
    got = by_id(language_id.identify(table(spark, [t for t, _ in tests] + [None, "", "12 !"]), prototypes))
    assert all(got[i]["lang_pred"] == k for i, (_, k) in enumerate(tests))
    assert [got[i]["lang_pred"] for i in range(60, 63)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert by_id(language_id.identify(table(spark, ["abc"]), {}))[0]["lang_pred"] == "und"


def test_rare_languages_are_learned_from_all_their_texts(spark):
    rng = random.Random(11)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(20))
    rare = spark.createDataFrame([(make("uvwxyz"), "rare") for _ in range(6)], "text string, lang string")
    common = spark.createDataFrame(
        [(make("abcdef"), "common") for _ in range(3000)] + [("one text", "copies")] * 300, "text string, lang string")
    got = language_id.train_prototypes(common.union(rare), max_texts=20)
    assert set(got) == {"common", "copies", "rare"}
    assert got["rare"] == pytest.approx(language_id.train_prototypes(rare)["rare"], abs=1e-6)


@pytest.mark.parametrize("operator", [
    license_scan.scan_licenses, repeated_passages.repeat_report, repeated_passages.remove_repeats,
    simhash.near_duplicates, quality_rules.text_statistics, simhash.keep_first])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_are_decontaminated_one_by_one(spark):
    item, clean = " ".join(f"item{i}" for i in range(12)), "nothing to see here"
    rows = [(1, item), (1, clean), (1, clean), (None, "x " + item), (None, clean), (None, None), (2, item), (2, item), (3, "")]
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in rows], "doc_id long, text string, key string, row string, id string")
    items = spark.createDataFrame([("t", item)], "item_id string, text string")
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    left = [(1, clean), (1, clean), (None, clean), (None, None), (3, "")]
    assert sorted((r[:2] for r in kept.collect()), key=repr) == sorted(left, key=repr)
    assert decontaminate.drop_contaminated(docs.limit(0), items).collect() == []
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == len(rows)
