"""Tokens, languages, benchmark items, licences, chat windows, pages, addresses and vectors."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from txnrisk.llm import byte_bpe, chat, decontaminate, languages, licences, main_text, neighbours, url_rules

ODD_TEXTS = ["", None, "it's I'LL  don't\n\n x", "日本語 👩‍👩‍👧 \x85é", "<|endoftext|>", "   ", "a" * 5000, "1٣½ ...", "same", "same"]


def test_tokens_equal_those_of_tiktoken_and_decode_to_the_text(spark):
    ranks = byte_bpe.default_ranks()
    expected = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "ids long, text string")
    rows = byte_bpe.decode(byte_bpe.encode(docs.withColumn("n", F.col("ids")), ranks, offsets=True), ranks).collect()
    for r in rows:
        text = ODD_TEXTS[r.n] or ""
        assert list(r.ids) == expected.encode_ordinary(text) and bytes(r.decoded).decode() == text
        assert list(r.ends) == sorted(r.ends) and (r.ends or [0])[-1] == len(text)


def test_languages_and_mixtures(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = languages.identify(docs, languages.fit(docs.where(~languages.held_out()))).where(languages.held_out())
    right = found.select(F.avg((F.get("languages", F.lit(0))["lang"] == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97


def test_language_shares_of_a_mixed_text():
    # Two made-up languages with different letters, and a text that holds three parts of one and one of the other.
    counts = {}
    for name, letters in (("a", "abcde"), ("b", "vwxyz")):
        slots, n = languages.ngram_counts(" ".join(random.Random(name).choices(letters, k=3000)).replace(" ", "")[:3000])
        weights = np.full(languages.SLOTS, 0.1)
        weights[slots] += n
        counts[name] = np.log(weights / weights.sum())
    rng, model = random.Random(5), np.array(list(counts.values()))
    text = "".join(rng.choices("abcde", k=600)) + " " + "".join(rng.choices("vwxyz", k=200))
    shares = languages.mixture(text, list(counts), model)
    assert list(shares) == ["a", "b"] and abs(shares["a"] - 0.75) < 0.03
    assert list(languages.mixture("".join(rng.choices("abcde", k=600)), list(counts), model)) == ["a"]
    assert languages.mixture("12 .. 3", list(counts), model) == {} == languages.mixture(None, list(counts), model)


def test_texts_without_letters_are_rejected(spark):
    rows = [(1, "some words", "en"), (2, "... 12", "en"), (3, None, None), (4, "more words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in languages.with_language(docs).collect()} == {1, 4}
    assert languages.with_language(docs.limit(0)).count() == 0


def test_benchmark_items_with_replaced_words_are_found(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    items = [rng.sample(words, rng.randint(10, 50)) for _ in range(60)] + [["few", "words", "here"], []]
    texts, expected = [], set()
    for i, item in enumerate(items):
        changed = list(item)
        for at in rng.sample(range(len(item)), len(item) // 5):
            changed[at] = "other"
        texts.append(" ".join([*rng.sample(words, 30), *changed, *rng.sample(words, 30)]).upper())
        expected |= {(i, i)} if item else set()
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (902, "few words there")], "doc_id long, text string")
    bench = spark.createDataFrame([*((i, "\n".join(t)) for i, t in enumerate(items)), (99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_overlaps(docs, bench).collect()}
    assert found == expected
    assert {r.doc_id for r in decontaminate.without_benchmark(docs, bench).collect()} == {61, 900, 901, 902}
    assert decontaminate.benchmark_overlaps(docs, bench.limit(0)).count() == 0


def test_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 2)
    bench = spark.createDataFrame([(i, " ".join(f"{c}{i}" for c in "abcdefgh")) for i in range(5)], "item_id long, text string")
    docs = bench.select(F.col("item_id").alias("doc_id"), "text")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.benchmark_overlaps(docs, bench).collect()) == [(i, i) for i in range(5)]


def test_licence_rules_need_their_sentences_in_order(spark):
    grant, notice = licences.SENTENCES["mit-grant"], licences.SENTENCES["mit-notice"]
    texts = [f"Intro. {grant}:\n\n{notice.upper()}.", f"{notice}. {grant}.", "x\nReleased under the MIT License.\ny", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in licences.find_licences(docs).collect())
    assert found == [(0, "MIT", 1, 2), (2, "MIT", 1, 1)]


APACHE = """Copyright 2020 Some Body

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
BSD2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD3 = f"""{BSD2}

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GNU = """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU {} Public License
# as published by the Free Software Foundation; either version {}
# of the License, or (at your option) any later version."""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""


@pytest.mark.parametrize(
    "text, licence",
    [
        (APACHE, "Apache-2.0"), (MIT, "MIT"), (ISC, "ISC"), (BSD2, "BSD-2-Clause"), (BSD3, "BSD-3-Clause"), (MPL, "MPL-2.0"),
        (GNU.format("General", "2"), "GPL-2.0"), (GNU.format("General", "3"), "GPL-3.0"), (GNU.format("Lesser General", "2.1"), "LGPL-2.1"),
        ("                  GNU GENERAL PUBLIC LICENSE\n                    Version 2, June 1991\n", "GPL-2.0"),
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", "MIT"),
        ("The code is released under the terms of the\nGNU LGPL v3 or later.", "LGPL-3.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("Use is not licensed under the MIT License.", None), ("It is licensed under the MIT umbrella.", None),
    ],
)
def test_standard_notices_are_recognised(text, licence):
    found = licences.Rules(licences.SENTENCES, licences.RULES).notices(f"Some text.\n{text}\nMore text.")
    assert [name for name, _, _ in found] == ([licence] if licence else [])


@pytest.mark.parametrize(
    "text, expected",
    [
        ("// SPDX-License-Identifier: MIT", ["MIT"]), ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]), ("MIT License", ["MIT"]), ("License: MIT", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("This tool is licensed under the MIT license, see LICENSE", ["MIT"]), ("The\nApache License,\nVersion 2.0", ["Apache-2.0"]),
        ("License: see below", []), ("The MIT building", []), ("Licensed under the MIT license or a licence of ours", []),
    ],
)
def test_labels_headings_and_choices_of_licences(text, expected):
    assert [name for name, _, _ in licences.Rules(licences.SENTENCES, licences.RULES).notices(f"Some text.\n{text}\nMore text.")] == expected


def test_licence_sequences_equal_those_of_a_plain_search():
    """Made-up sentences and rules, in texts that mix them, wrapped at random."""
    known = {"a": "one two three four", "b": "five six seven", "c": "one two three", "d": "eight nine ten"}
    rules = (("A", ("a",)), ("AB", ("a", "b")), ("CB", ("c", "b")), ("CBD", ("c", "b", "d")), ("D", ("d",)))

    def spans(lines, at, ids):
        """Ends of all ways to read the sentences from a line on."""
        if not ids:
            return [at]
        ends = [e for e in range(at + 1, len(lines) + 1) if " ".join(lines[at:e]) == known[ids[0]]]
        return [last for e in ends for last in spans(lines, e, ids[1:])]

    rng, found = random.Random(3), licences.Rules(known, rules, {})
    for _ in range(500):
        words = " ".join(rng.choice([*known.values(), "four", "other words"]) for _ in range(8))
        text = "".join(w + rng.choice(" \n" if rng.random() < 0.3 else "\n" if w in ("four", "seven", "three", "ten") else " ") for w in words.split())
        lines, at, expected = [x.strip() for x in text.split("\n") if x.strip()], 0, []
        while at < len(lines):
            fits = [(len(ids), end, name) for name, ids in rules for end in spans(lines, at, ids)]
            if fits:
                _, end, name = max(fits)
                expected.append((name, at, end - at))
            at = end if fits else at + 1
        assert list(found.notices(text)) == expected


def test_no_documents_hold_no_licences(spark):
    assert licences.find_licences(spark.createDataFrame([], "doc_id long, text string, licence string")).collect() == []


def test_chat_windows_hold_each_turn_once_and_learn_each_answer_once(spark):
    rng, rows = random.Random(6), []
    marks = ["</turn>\n", "### user\n", "\\", "\\t", "\n", "plain words", "é👩", "\\\\h### "]
    for conv in range(12):
        rows += [(conv, t, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(marks, k=rng.randint(0, 60)))) for t in range(rng.randint(1, 40))]
    rows += [(50, 0, None, None), (50, None, "user", "x"), (51, 1, "assistant", "a"), (51, 1, "assistant", "a"), (None, 0, "a\nb", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, new_tokens=60, history_tokens=20).collect()
    new, learned = {}, {}
    for w in sorted(windows, key=lambda w: (w.conv_id or -1, w.window)):
        new[w.conv_id] = new.get(w.conv_id, "") + w.text[w.new_start :]
        learned.setdefault(w.conv_id, []).extend(w.text[s.start : s.start + s.length] for s in w.loss)

    def plain(text: str) -> str:
        for code, mark in (("\\n", "\n"), ("\\t", "</turn>"), ("\\h", "### "), ("\\b", "\\")):
            text = text.replace(code, mark)
        return text

    order = sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1], r[2] or "", r[3] or ""))
    for conv in new:
        mine = [(role or "", text or "") for c, _, role, text in order if c == conv]
        read = [t.split("\n", 1) for t in new[conv].removesuffix("</turn>\n").split("</turn>\n")]
        assert sorted((plain(r.removeprefix("### ")), plain(t)) for r, t in read) == sorted(mine)
        assert sorted(map(plain, learned[conv])) == sorted(t for r, t in mine if r == "assistant")
    assert any(w.new_start > 0 for w in windows) and {w.conv_id for w in windows} == {r[0] for r in rows}


def test_main_text_of_a_page():
    page = """<html><head><title>t</title><style>p{}</style></head><body class=x><header>Site</header><nav><a>menu</a></nav>
      <div class="cookie-notice">We use cookies</div><article><header><h1>Head &amp; line</h1></header><p><b>One
      two<br>three<p>Four</p><div class="ad">Buy</div><script>var t="</p>";</script><form>mail</form><blockquote>Said</blockquote>
      <section id='comments'><p>First!</p></section></article><aside>More</aside><footer>&copy; me</footer>"""
    assert main_text.main_text(page) == "Head & line\n\nOne two three\n\nFour\n\nSaid"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p") == ""
    assert main_text.main_text("just text") == "just text"


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article><p>Intro <a class="related">x</a> more</p><p>Rest</p></article>', "Intro more\n\nRest"),
        ('<p>Intro <span class=comments><span>3</span> <b>new</b> replies</span>more<p>Rest', "Intro more\n\nRest"),
        ("<p>Intro <a class=related>x<p>Rest</p></a><p>End", "Intro\n\nRest\n\nEnd"),
        ("<div>Intro <a class=promo><div>x</div>y</a> more</div>Rest", "Intro more\n\nRest"),
        ("<div>Intro <span class=ad>x</div>Rest<img class=ad> of it", "Intro\n\nRest of it"),
    ],
)
def test_text_goes_on_after_an_inline_aside(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize(
    "page",
    [
        '<body class="has-sidebar"><p>Text</p>',
        '<body class="sidebar"><p>Text</p>',
        '<div class="content no-sidebar"><p>Text</p></div>',
        '<article class="post comments-open related"><p>Text</p></article>',
        '<div><h1 class="main-title"></h1><p>Text</p></div>',
        '<div class="site-footer">x</div><div id="main"><p>Text</p><ul class="related-posts"><li>x</ul></div><p>x</p>',
    ],
)
def test_only_whole_names_mark_asides_and_articles(page):
    assert main_text.main_text(page) == "Text"


def test_pages_of_any_depth(spark):
    pages = [(i, f"http://a.org/{i}", "<div>" * 5000 + f"<p>Story {i}</p>" + "<ul><li>" * 2000) for i in range(12)]
    found = main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(12)}


@pytest.mark.parametrize("tag", ["article", "div"])
def test_the_layout_shows_the_story_where_no_name_does(spark, tag):
    """Made-up pages of hosts of one to three pages; adverts differ and can be longer than a story."""
    page = "<nav><a>Menu</a></nav><div>{ad}</div><{tag}><h1>Head {i}</h1><p>{story}</p></{tag}><footer>Us</footer>"
    stories = {i: " ".join(f"story{i}x{j}" for j in range(3 if i == 5 else 60)) for i in range(12)}
    pages = [(i, f"http://h{i // (1 + i % 3)}.org/{i}", page.format(tag=tag, i=i, story=s, ad=f"Buy {i} " * 6)) for i, s in stories.items()]
    found = main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Head {i}\n\n{s}" for i, s in stories.items()}


@pytest.mark.parametrize("lead", ['<div id="main"></div>', "<article>Read this next</article>"])
def test_a_story_outside_slight_articles_stays(lead):
    story = "A story of many words " * 20
    assert story.strip() in main_text.main_text(f"<body>{lead}<div><p>{story}</p></div></body>")


def test_near_copies_on_a_small_host_keep_their_text(spark):
    shared = "<div><p>" + "</p><p>".join(f"Paragraph {i} of a copied story" for i in range(8)) + "</p><p>Copy {0}</p></div>"
    rows = spark.createDataFrame([(i, "http://a.org/", shared.format(i)) for i in range(2)], "page_id long, url string, html string")
    assert all(len(r.text.split("\n\n")) == 9 for r in main_text.extract(rows).collect())


def test_no_pages(spark):
    assert main_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


@pytest.mark.parametrize("width", [20, 400])
def test_lists_of_siblings_are_aligned_by_most_shared_nodes_at_any_width(width):
    """Both shapes are made up; the second lacks the first two of the first one's varied siblings."""
    blocks = [["ph"[i % 2], [2 * i + 1], [["abcdefg"[i * i % 7], [2 * i + 2], []]]] for i in range(width)]
    found = dict(main_text.match(["div", [0], blocks], ["div", [0], blocks[2:]]))
    assert found == {0: 0} | {n: n for n in range(5, 2 * width + 1)}


def test_wide_pages_are_aligned_in_bounded_time(spark):
    """Ten thousand blocks of two kinds by turns on each page, with a slogan that all pages share."""
    page = "<p>Our slogan</p>" + "<section>Part {0}</section><p>Text {0}</p>" * 5000
    rows = spark.createDataFrame([(i, "http://a.org/", page.format(i)) for i in range(3)], "page_id long, url string, html string")
    started = time.monotonic()
    assert all(r.text.count(f"Text {r.page_id}") == 5000 and "slogan" not in r.text for r in main_text.extract(rows).collect())
    assert time.monotonic() - started < 30


@pytest.mark.parametrize("broadcast_bytes", [main_text.BROADCAST_BYTES, -1])
def test_texts_that_a_host_repeats_in_place_are_template(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(main_text, "BROADCAST_BYTES", broadcast_bytes)
    body = "<html><body><div><p>Read on every day</p></div><article><p>Story {0} of {0}</p><p>End {0}</p></article><p>Call us</p>"
    div = "<html><body><div>Our slogan</div><div><p>Story {0} of {0}</p><p>Also {0}</p></div></body></html>"
    pages = [(i, f"http://a.org/{i}", body.format(i)) for i in range(12)] + [(20 + i, f"http://b.org/{i}", div.format(i)) for i in range(12)]
    pages += [(40 + i, "http://c.org/", "<p>A copied page stays</p>") for i in range(15)] + [(90, None, None)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = main_text.extract(rows.withColumns({"host": F.lit("old"), "frame": F.lit(1), "text": F.lit("old")}))
    assert found.columns == ["page_id", "url", "host", "frame", "text"] and {r.host for r in found.collect()} == {"old"}
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[3] == "Story 3 of 3\n\nEnd 3" and texts[23] == "Story 3 of 3\n\nAlso 3"
    assert texts[45] == "A copied page stays" and texts[90] == "" and len(texts) == len(pages)


def test_near_copies_of_an_article_keep_their_shared_text(spark):
    page = "<body><div>Our slogan</div><article><p>A shared paragraph</p><p>Seen {0} times</p></article>"
    rows = spark.createDataFrame([(i, "http://a.org/", page.format(i)) for i in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract(rows).collect()} == {i: f"A shared paragraph\n\nSeen {i} times" for i in range(12)}


def test_rules_and_aliases(spark):
    urls = ["http://A.net/x", "https://www.example.net/en/1?q", "http://example.com/de/", "http://one.org/a", "http://two.org/b",
            "http://three.org/fr/c", "http://net", None, "no address", "http://notexample.com/de/", "http://four.org/d"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    links = [("http://one.org/a", "http://a.net/x"), ("http://two.org/b", "http://three.org/fr/c"), ("http://two.org/b", "http://b.net/"), ("http://b.net/", None)]
    found = url_rules.judge(pages, spark.createDataFrame(links, "source string, target string")).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "block", "block", "allow", "allow", "allow", "allow", "allow", "allow", "allow"]
    assert [r.rule for r in found[:4]] == ["net/", "example.net/en/", "example.com/de/", None]
    assert (found[0].host, found[0].path, found[7].host, found[8].path) == ("a.net", "/x", "", "")


def test_links_in_pages(spark):
    pages = [("http://a.org/x", '<link href="/y" rel="canonical">'), ("http://b.org/", '<meta http-equiv=refresh content="0; url=https://c.org/z">'), ("http://d.org/", None)]
    found = url_rules.page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {tuple(r) for r in found} == {("http://a.org/x", "http://a.org/y"), ("http://b.org/", "https://c.org/z")}


def test_pages_told_apart_by_their_query_are_judged_apart(spark):
    urls = ["http://a.org/index.php?id=1", "http://a.org/index.php?id=2", "http://a.org/index.php", "http://b.net/x?id=3", None]
    links = [("https://a.org/index.php?id=1#top", "http://b.net/x?id=3"), (None, "http://b.net/x?id=3")]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    found = url_rules.judge(pages, spark.createDataFrame(links, "source string, target string")).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "allow", "block", "allow"]


@pytest.mark.parametrize("part", ["<link ", "<link rel=canonical ", "<base href= ", "<meta http-equiv=refresh url=", " rel=canonical", " "])
def test_links_of_pages_with_unclosed_tags_are_found_in_linear_time(spark, part):
    pages = [("http://a.org/", "<link rel=canonical href=/b><link href=" + part * (1_000_000 // len(part)))]
    started = time.monotonic()
    found = url_rules.page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert [r.target for r in found] == ["http://a.org/b"] and time.monotonic() - started < 20


def test_names_of_page_columns_do_not_clash(spark):
    names = ["node", "shared", "component", "rule", "at", "page", "src", "a.b"]
    pages = spark.createDataFrame([("http://a.org/x", *names)], ["url", *names])
    links = spark.createDataFrame([("http://a.org/x", "http://b.net/")], "source string, target string")
    row = url_rules.judge(pages, links).first().asDict()
    assert row["verdict"] == "block" and row["rule"] is None and all(row[n] == n for n in names if n != "rule")


def test_relative_links_start_from_the_page(spark):
    page = "http://a.org/b/c?q=1"
    targets = ["next.html", "../d/./e?x=1&amp;y=http://z.org", "?p=2", "/f/../g/..", "//H.org/i", "../../../k", "#top", "mailto:x", "https://l.org"]
    expected = ["/b/next.html", "/d/e?x=1&y=http://z.org", "/b/c?p=2", "/", None, "/k", "/b/c?q=1"]
    whole = [*(p and "http://a.org" + p for p in expected), None, "https://l.org"]
    whole[4] = "http://H.org/i"
    pages = [(f"{page}#{i}", f'<meta http-equiv="refresh" content="0;url={t}">') for i, t in enumerate(targets)]
    pages += [("http://a.org", "<link rel=canonical href=m>"), ("http://a.org/n", '<base href="/o/"><link rel=canonical href=m>'), ("none", "<link rel=canonical href=m>")]
    found = {r.source: r.target for r in url_rules.page_links(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert [found.pop(f"{page}#{i}", None) for i in range(len(targets))] == whole
    assert found == {"http://a.org": "http://a.org/m", "http://a.org/n": "http://a.org/o/m"}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<body><form><div>Menu</div><article><p>Text</p><form>Sign up</form><p>More</p></article></form>", "Text\n\nMore"),
        ("<main><p>Text</p><form><article>Reply</article></form></main>", "Text"),
        ("<nav><form><article>Link</article></form></nav><p>Text</p>", "Text"),
        ("<form><div class=comments><article>Reply</article></div></form><p>Text</p>", "Text"),
    ],
)
def test_forms_around_articles_are_no_asides(page, text):
    assert main_text.main_text(page) == text


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("n", [0, 4, 700])
def test_neighbours_match_brute_force(spark, n):
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(n, 6)).round(2)
    vectors[n // 2 : n // 2 + n // 4] = vectors[:1] if n else vectors[:0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1050, [0.0] * 6, "x"), (1100, [float("nan")] * 6, "x"), (1150, [None] * 6, "x"), (1200, [1.0], "x"), (None, [1.0] * 6, "x")]
    found = neighbours.nearest(spark.createDataFrame(rows + odd * (n > 10), "vec_id long, embedding array<float>, score string"))
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    units = vectors.astype(np.float32).astype(np.float64)
    units = units / np.linalg.norm(units, axis=1, keepdims=True)
    expected = {}
    for q in range(0, n, 50):
        scores = (units @ units[q]).round(12)
        order = [int(i) for i in np.lexsort((np.arange(n), -scores)) if i != q][:5]
        expected |= {q: order} if order else {}
    assert got == expected
