"""Small made-up rows, odd ones included, through each corpus operator."""

import random

from speciesframe.llm import chat, licenses, line_rules, surrogates, urls

DOCS = "doc_id long, text string, row string"


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_surrogates_are_distinct_and_consistent(spark):
    # Made-up addresses, numbers and names.
    a, b = "mail anna.1@mail.example.com or 10.20.30.40, Mrs. Jane Doe", "anna.1@mail.example.com +1 (017) 555-7713"
    docs = spark.createDataFrame([(1, a, "r"), (2, b, "r"), (3, None, "r"), (4, "", "r"), (5, "clean 12", "r"), (2, b, "r")], DOCS)
    rows = surrogates.replace_personal_data(docs, "k").collect()
    text = {r.doc_id: r.text for r in rows}
    assert len(rows) == 6 and text[3] is None and text[4] == "" and text[5] == "clean 12"
    assert not any(x in text[1] + text[2] for x in ("anna", "10.20.30.40", "Jane", "555-7713"))
    assert text[1].split()[1] == text[2].split()[0] and "Mrs. " in text[1]


def test_long_secrets_are_replaced(spark):
    # Made-up secrets: a long one, one with the other quote inside, one that is never closed.
    long = "aB3." * 5000
    texts = [f'x token="{long}" y', "password = \"it's Hidden77\" z", "api_key: 'Qwerty123456\nnext"]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert [len(got[i]) for i in range(3)] == [len(t) for t in texts]
    assert got[0].startswith('x token="') and got[0].endswith('" y') and "aB3.aB3." not in got[0]
    assert "Hidden" not in got[1] and got[1].endswith('" z') and "Qwerty" not in got[2] and got[2].endswith("\nnext")


def test_shortest_entities_are_replaced(spark):
    # Made-up entities, each the shortest that its pattern takes.
    shortest = {"email": "a@b.c", "secret": "token='abcdefgh", "ip": "8.8.8.8", "phone": "+12345", "card": "1234567812345678", "name": "Mr. Xy"}
    assert set(shortest) == set(surrogates.PATTERNS)
    docs = spark.createDataFrame([(i, f"see {e}", "r") for i, e in enumerate(shortest.values())], DOCS)
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert [e for i, e in enumerate(shortest.values()) if e in got[i]] == []


def test_chats_read_back(spark):
    turns = [(1, 0, "user", "a <|end|>\n \\<| b"), (1, 1, "assistant", "x\\"), (1, 2, None, None), (1, 3, "assistant", "<<||")]
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    examples = sorted(chat.example_texts(formatted).collect(), key=lambda r: r.position)
    assert [chat.unescape(r.text[r.loss_start : r.loss_end]) for r in examples] == ["x\\", "<<||"]
    assert chat.conversation_digests(formatted).first().loss_chars == 6


def test_digests_are_read_from_one_example_per_reply(spark, monkeypatch):
    # Made-up turns; the second conversation has no reply, the first goes on after its last one.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e"), (2, 0, "user", "f")]
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    whole = {i: "".join(f"<|turn|>{r}<|text|>{t}<|end|>\n" for c, _, r, t in turns if c == i) for i in (1, 2)}
    examples = sorted(chat.example_texts(formatted).collect())
    assert [(r.conv_id, r.position, r.text[r.loss_start : r.loss_end] if r.loss_start else None) for r in examples] == [
        (1, 2, "b"), (1, 4, "d"), (1, 5, None), (2, 1, None),
    ]
    assert all(whole[r.conv_id].startswith(r.text) for r in examples) and examples[2].text == whole[1] and examples[3].text == whole[2]
    made, make = [], chat._examples
    monkeypatch.setattr(chat, "_examples", lambda rows: made.append(make(rows)) or made[-1])
    got = {r.conv_id: (r.n_turns, r.loss_chars, r.formatted_chars) for r in chat.conversation_digests(formatted).collect()}
    assert got == {1: (5, 2, len(whole[1])), 2: (1, 0, len(whole[2]))} and made[0].count() == 4


def test_licenses_and_urls(spark):
    docs = [(1, "x\nLicensed under the Apache License, Version 2.0.\ny", "r"), (2, "the license of birds", "r"), (3, None, "r")]
    assert [(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(docs, DOCS)).collect()] == [(1, "Apache-2.0")]
    pages = [(1, "http://A.example.NET/en/1?x"), (2, "http://b.net/q"), (3, None), (4, "no address"), (5, "http://x.org/fr/#a")]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), urls.RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "/q", "net/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("x.org", "/fr/", "org/fr/", "allow"),
    ]


def test_every_notice_is_found(spark):
    docs = spark.createDataFrame([(i, f"x\n{n}\ny", "r") for i, n in enumerate(licenses.NOTICES.values())], DOCS)
    got = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect())
    assert got == list(enumerate(licenses.NOTICES)) and "All rights reserved." in licenses.NOTICES.values()


def test_several_notices_in_one_line(spark):
    mit, apache = licenses.NOTICES["MIT"], licenses.NOTICES["Apache-2.0"]
    far = " ".join(["copyright", *prose(6, 76), apache, *prose(7, 300), mit, mit])
    docs = spark.createDataFrame([(1, f"{mit} {apache}", "r"), (2, far, "r")], DOCS)
    got = [(r.doc_id, r.license) for r in licenses.find_licenses(docs.coalesce(1)).collect()]
    assert got == [(1, "MIT"), (1, "Apache-2.0"), (2, "Apache-2.0"), (2, "MIT"), (2, "MIT")]


def test_base_counts():
    assert line_rules.base_counts("a b c\na b c\n# é|")[0] == (8, 9, 2, 1, 6)
    assert line_rules.base_counts(None)[0] == (0, 0, 0, 0, 0)
