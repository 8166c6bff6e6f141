"""Word runs, main text of pages, conversation repair and token ids against plain versions, on made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from roadmatch.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from roadmatch.llm.conversation_repair import repair_summaries
from roadmatch.llm.main_text import fit_labeller, main_text
from roadmatch.llm.packing import pack_documents
from roadmatch.llm.tokens import BYTE_LEVEL_PATTERN, tokenizer_file
from roadmatch.llm.word_runs import runs_of, word_runs
from pyspark.sql import functions as F


def plain_runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            n, own = i - start, words[start:i]
            smaller = any(all(own[k] == own[k - r] for k in range(r, n)) for r in range(1, q))
            if n >= max(6, 4 * q) and not smaller:
                found.add((start, n, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(4)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(50))]
        assert runs_of(words) == plain_runs(words)


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n ", "a b " * 4, "x " + "A a " * 3 + "y", "one two three " * 5000 + "end", "a b " * 6, "a b " * 4]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in word_runs(docs).collect()}
    assert [got[i] for i in range(5)] == [([], ""), ([], ""), ([], ""), ([(0, 8, 2)], "a b"), ([], "x A a A a A a y")]
    assert got[5] == ([(0, 15000, 3)], "one two three end") and got[6] == ([(0, 6, 1)], "a b") and got[7] == got[3]
    assert word_runs(docs.limit(0)).count() == 0


def test_main_text_leaves_out_what_stands_around_it(spark):
    menu = "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>"
    body = "<h1>A &amp; B</h1><p>First   part <b>bold<br>line.<p>Second part of the text, a longer one.</p>"
    comment = "<div class=comments><p>I think that this is a very good article, thank you.</p></div>"
    page = f"<title>t</title><script>var t = '</p>';</script>{menu}<article>{body}</article>{comment}<footer>Imprint</footer>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, page), (5, menu)], "page_id long, html string")
    weights = fit_labeller(pages)
    got = {r.page_id: r.text for r in pages.select("page_id", main_text(weights, F.col("html")).alias("text")).collect()}
    text = "A & B\n\nFirst part bold line.\n\nSecond part of the text, a longer one."
    assert got == {1: text, 2: "", 3: "", 4: text, 5: ""}


def plain_repair(rows):
    """Cost, audit and digest by trying every edit in turn and keeping the best way into each state."""
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def better(ways, state, way):
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way

    def inserted(ways):
        for _ in range(3):
            for state, (cost, audit, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    if (state, role[0]) in follows:
                        better(ways, role[0], (cost + 5, audit + "I", [*lines, f"{role}:"]))
        return ways

    ways, seen = inserted({"": (0, "", [])}), set()
    for role, text in rows:
        gone = not text.strip(" \t\n\x0b\x0c\r") or (role, text) in seen
        extra = 0 if text.strip()[-1:] in tuple(".!?") else 5
        seen.add((role, text))
        after = {}
        for state, (cost, audit, lines) in ways.items():
            better(after, state, (cost + 2, audit + "D", lines))
            for new, letter, price in ((role, "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
                if not gone and (state, new[:1]) in follows:
                    better(after, new[0], (cost + extra + price, audit + letter, [*lines, f"{new}:{text}"]))
        ways = inserted(after)
    cost, audit, lines = min(ways[s] for s in ("", "a") if s in ways)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_equal_plain_search_also_in_long_conversations(spark):
    draw = random.Random(8)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool"], ["", " ", "Yes.", "No", "Why?"]
    made = {c: [(draw.choice(roles), draw.choice([*texts, f"{c} {t}.", f"{t}!"])) for t in range(draw.randrange(9))] for c in range(80)}
    made[100] = [(draw.choice(roles), draw.choice(["", f"{t}.", f"{t}"])) for t in range(800)]
    made[101] = [("user", "" if t < 790 else f"{t}.") for t in range(800)]  # several chunks of rows that must all go
    rows = [(c, t, role, text, "x") for c, own in made.items() for t, (role, text) in enumerate(own)]
    known = spark.createDataFrame([(c,) for c in made], "conv_id long")
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kind string")
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repair_summaries(table, known).collect()}
    assert got == {c: plain_repair(own) for c, own in made.items()}
    assert repair_summaries(table.limit(0), known.limit(0)).count() == 0


ODD_TEXTS = [None, "", " ", "  two  gaps ", "I'll say: <|endoftext|> it's 12,345!\n\n\tEnd ", "é́ \U0001f600‍ x y", "a b " * 3000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate([*ODD_TEXTS, ODD_TEXTS[4]])], "doc_id long, text string, ids int")


def test_byte_pair_ids_equal_those_of_the_library(odd_docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(read_ranks(path))}
    known = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in decode_ids(encode_texts(odd_docs, path), path).collect():
        text = [*ODD_TEXTS, ODD_TEXTS[4]][r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text) and r.decoded.decode() == text


def test_packed_ids_equal_those_of_the_library(odd_docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    pieces, sequences = {}, {}
    for r in pack_documents(odd_docs, path).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate([*ODD_TEXTS, ODD_TEXTS[4]]):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(x for _, x in sorted(pieces[i])), "<u4").tolist() == ids
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
