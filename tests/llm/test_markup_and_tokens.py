"""Page text, chat formatting, token counts and piece encoding. All texts are
made up for the tests."""

from __future__ import annotations

import os
import random
import time

import pytest
import sentencepiece

from cellprint.llm import chat_format, page_text, piece_codec, token_counts

ARTICLE = "<h1>A &amp; B</h1><p>First  <b>para</b>graph\nwith enough words to count as text.<p>Second one, just as long as that one.<br>End.</p>"
TEXT = "A & B First paragraph with enough words to count as text. Second one, just as long as that one. End."


@pytest.mark.parametrize("page, expected", [
    (f"<html><head><title>T</title></head><body><nav><a>Home</a></nav><article>{ARTICLE}</article><footer>(c)</footer></body></html>", TEXT),
    (f"<body><div id=menu>Home</div><div class='content'>{ARTICLE}</div><div class='comments'><p>I like this article a lot, thank you.</p></div></body>", TEXT),
    (f"<body><header>Site</header><main><script>var a='<p>';</script>{ARTICLE}<aside>More</aside><form>Name <input></form></main>", TEXT),
    ("plain text only", "plain text only"), ("", ""), (None, ""), ("<div><p>unclosed", "unclosed"), ("<p></p></div></p>", ""),
])
def test_main_text(page, expected):
    assert page_text.main_text(page) == expected


LONG = "<p>A paragraph of the article, long enough to outweigh whatever stands beside it on the page.</p>" * 9
LONG_TEXT = " ".join(["A paragraph of the article, long enough to outweigh whatever stands beside it on the page."] * 9)


@pytest.mark.parametrize("page", [
    f"<article><h1>Title</h1><p>Intro</p><div class=body>{LONG}</div></article>",
    f"<main><h1>Title</h1><p>Intro</p><section>{LONG}</section></main>",
    f"<article><header class='entry-header'><h1>Title</h1></header><p>Intro</p>{LONG}</article>",
    f"<article><header class='header'><h1>Title</h1></header><p>Intro</p>{LONG}</article>",
    f"<div class='site-header'>Site</div><div class='content has-sidebar'><h1>Title</h1><p>Intro</p>{LONG}</div><div id='sidebar-2'>More</div>",
    f"<body><nav>Home</nav><div><h1><a href=/1>Title</a></h1><div class=share>Send</div><p>Intro</p><div>{LONG}</div></div><p>Imprint</p></body>",
    f"<body><div><a href=/>Home</a> <a href=/news>All the news</a></div><div><h1>Title</h1><p>Intro</p><div>{LONG}</div></div></body>",
    f"<body><form action=/><div class=nav>Home</div><input><label>Search</label><div><h1>Title</h1><p>Intro</p><div>{LONG}</div></div></form></body>",
    f"<body><nav>Home</nav><form>Search the site <button>Go</button></form><div class=widget><h1>Title</h1><p>Intro</p>{LONG}</div></body>",
    f"<article><h1>Title</h1><p><label>Intro</label></p>{LONG}</article><div class=user-comments>{LONG}{LONG}</div>",
])
def test_text_beside_the_longest_part_of_an_article_stays(page):
    assert page_text.main_text(page) == f"Title Intro {LONG_TEXT}"


def test_content_lines_tell_an_article_from_a_long_form():
    options = "".join(f"<p><b>x{i}</b> <i>yes</i> <b>no</b></p>" for i in range(60))
    page = f"<body><form>{options}</form><div>{LONG}</div></body>"
    assert page_text.main_text(page) == LONG_TEXT


def test_time_grows_with_the_length_of_nested_pages():
    pages = ["<div>" * n + "<blockquote>x</b></i>" * n for n in (4_000, 16_000)]
    spent = []
    for page in pages:
        start = time.process_time()
        assert page_text.main_text(page).count("x") == page.count("x")
        spent.append(time.process_time() - start)
    assert spent[1] < 10 * spent[0] + 1


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>x y</p>", "old"), (2, None, None)], "page_id long, html string, text string")
    got = page_text.extract_text(pages)
    assert got.columns == ["page_id", "text"] and {tuple(r) for r in got.collect()} == {(1, "x y"), (2, "")}
    assert page_text.extract_text(pages.limit(0)).count() == 0


CHATS = [
    (1, 1, "assistant", "fine <|im_end|>"), (1, 0, "user", "<\\|x<"), (1, 2, "user", None), (2, None, None, "<|im_start|>"),
    (3, 0, "us\ner", "a"), (3, 1, "assistant", "<\\n"), (3, 1, "assistant", "<\\n"), (3, 2, "assistant", ""), (None, 0, "user", "é"),
]


def test_conversations_read_back_whole(spark):
    rows = spark.createDataFrame([(*r, "x") for r in CHATS], "conv_id long, turn int, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in chat_format.read_back(chat_format.format_conversations(rows)).collect()}
    turns = {k: [tuple(t) for t in r["turns"]] for k, r in got.items()}
    assert turns == {
        1: [("user", "<\\|x<"), ("assistant", "fine <|im_end|>"), ("user", "")], 2: [("", "<|im_start|>")],
        3: [("us\ner", "a"), ("assistant", "<\\n"), ("assistant", "<\\n"), ("assistant", "")], None: [("user", "é")]}
    assert {k: r["loss_text"] for k, r in got.items()} == {1: "fine <|im_end|>", 2: "", 3: "<\\n<\\n", None: ""}
    assert all(r["turn_ends"][-1] == len(r["formatted"]) and not r["rewrites_history"] for r in got.values())


def test_templates_that_rewrite_history_are_flagged():
    last_only = lambda turns: "".join(f"[{t}]" if k == len(turns) - 1 else f"({t})" for k, (_, t) in enumerate(turns))
    assert chat_format.render([("user", "a"), ("assistant", "b")], last_only, "assistant") == ("(a)[b]", [], [], True)


def test_long_conversations_are_rendered_in_linear_time():
    turns = [("user" if k % 3 else "assistant", f"turn {k} <|im_end|>") for k in range(4_000)]
    spent = []
    for n in (1_000, 4_000):
        start = time.process_time()
        output, ends, mask, rewrites = chat_format.render(turns[:n], chat_format.marked_turns, "assistant")
        spent.append(time.process_time() - start)
        assert output == chat_format.marked_turns(turns[:n]) and not rewrites
        assert [output[a:b] for a, b in zip([0, *ends], ends)] == [chat_format.marked_turns([t]) for t in turns[:n]]
        assert [chat_format.unescape(output[m["start"]:m["end"]]) for m in mask] == [t for r, t in turns[:n] if r == "assistant"]
    assert spent[1] < 10 * spent[0] + 1


def test_templates_that_look_far_back_are_rendered_whole():
    turns = [("assistant", str(k)) for k in range(60)]
    numbered = lambda turns: "<s>" + "".join(f"{k}:{text};" for k, (_, text) in enumerate(turns))
    output, ends, mask, rewrites = chat_format.render(turns, numbered, "assistant")
    assert (output, rewrites, len(ends)) == (numbered(turns), False, 60)
    assert [output[m["start"]:m["end"]] for m in mask] == [t for _, t in turns]
    cut = lambda turns: "".join(t for _, t in turns[-40:])  # forgets what lies further back
    assert chat_format.render(turns, cut, "assistant") == (cut(turns), [], [], True)


def test_counts_after_edits_equal_a_full_count(spark):
    rng = random.Random(1)
    alphabet = ["word", " ", " ", "  ", "\n", "é", "12", "!?", "'s", "日本"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        count = token_counts.encoder(f.read())
    rows, edited = [], {}
    for i in range(60):
        text = "".join(rng.choices(alphabet, k=rng.choice([0, 5, 900])))
        places = sorted(rng.choices(range(len(text) + 1), k=rng.choice([0, 2, 6])))
        edits = [(a, b, rng.choice(["", " ", "x", " new\n words "])) for a, b in zip(places[::2], places[1::2])]
        edits = [e for k, e in enumerate(edits) if not k or e[0] > edits[k - 1][1]]
        rows.append((i, text, edits))
        for a, b, new in reversed(edits):
            text = text[:a] + new + text[b:]
        edited[i] = text
    rows += [(60, None, None), (61, "left alone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, replacement: string>>")
    counted = token_counts.count_tokens(docs)
    assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()} == {i: count(t or "") for i, t, _ in rows}
    got = {r["doc_id"]: r for r in token_counts.recount_edited(counted).collect()}
    for i, text in edited.items():
        assert (got[i]["text"], got[i]["n_tokens"], sum(got[i]["leaf_chars"])) == (text, count(text), len(text))
    assert got[60]["text"] is None and got[61]["encoded_chars"] == 0


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    official = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = ["", None, " ", "  a  b ", "\n\t x", "日本語 é é 😀 ", " " * 37 + "x", "0000 11", "<s> <0x41>", "a" * 30]
    texts += ["".join(rng.choices("abcdefghijklmnop   .,é\n", k=rng.randint(1, 400))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    got = {r["doc_id"]: r for r in piece_codec.decode(piece_codec.encode(docs)).collect()}
    for i, text in enumerate(texts):
        assert got[i]["piece_ids"] == official.encode(text or "") and got[i]["decoded"] == (text or "")
