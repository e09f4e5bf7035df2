"""Empty tables, and tables whose other columns have the names that operators use themselves."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import byte_bpe, chat, decontaminate, languages, licences, main_text, neighbours, repeats, simhash, url_rules

# Made-up rows for the tests.
STORY = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
DOCS = [(1, f"{STORY}\nReleased under the MIT License.", "en"), (2, STORY, "en"), (3, "other words here", None), (3, None, "en"), (None, "", None)]
TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", "hi </turn>"), (1, 2, "assistant", "ho"), (2, 0, "assistant", None)]
PAGES = [("http://a.org/x", "<link rel=canonical href=/y><p>Text one</p>"), ("http://a.org/y", "<div>More</div>"), (None, None)]
TABLES = {
    "docs": (DOCS, "doc_id long, text string, lang string"),
    "turns": (TURNS, "conv_id long, turn long, role string, text string"),
    "pages": (PAGES, "url string, html string"),
    "vectors": ([(i, [1.0, float(i), 0.5]) for i in range(9)], "vec_id long, embedding array<double>"),
}


def _items(docs):
    return docs.sparkSession.createDataFrame([(7, STORY)], "item_id long, text string")


def _judged(pages):
    links = pages.sparkSession.createDataFrame([("http://a.org/x", "http://org/fr/")], "source string, target string")
    return url_rules.judge(pages, links)


# Operator, its table, and names that it uses for columns of its own.
OPERATORS = {
    "encode": (lambda t: byte_bpe.encode(t, byte_bpe.default_ranks(), offsets=True), "docs", "ids ends tokens"),
    "format_windows": (chat.format_windows, "turns", "body tokens block before total place window own piece end c b first"),
    "benchmark_overlaps": (lambda t: decontaminate.benchmark_overlaps(t, _items(t)), "docs", "item_id n_same n_words at_word item words"),
    "without_benchmark": (lambda t: decontaminate.without_benchmark(t, _items(t)), "docs", "item_id n_same n_words at_word item words"),
    "with_language": (languages.with_language, "docs", "languages share held_out slot"),
    "find_licences": (licences.find_licences, "docs", "licence at_sentence n_sentences"),
    "extract": (main_text.extract, "pages", "rest host frame template salt layout parts first last page"),
    "page_links": (url_rules.page_links, "pages", "source target tag base"),
    "judge": (_judged, "pages", "node shared component source target"),
    "nearest": (lambda t: neighbours.nearest(t, 2, 3), "vectors", "query_id rank score key vector label"),
    "without_repeats": (lambda t: repeats.without_repeats(t, 60), "docs", "doc kept n_bytes n_removed n_spans key at"),
    "near_duplicates": (lambda t: simhash.near_duplicates(t, 3, 2), "docs", "fingerprint component_id component node"),
    "keep_one_per_group": (lambda t: simhash.keep_one_per_group(t, 3, 2), "docs", "fingerprint component_id component node"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_names(spark, name):
    operator, table, names = OPERATORS[name]
    rows = spark.createDataFrame(*TABLES[table])
    wanted = operator(rows)
    clashing = operator(rows.withColumns({n: F.lit("old") for n in names.split()}))
    assert set(wanted.columns) <= set(clashing.columns) and len(set(clashing.columns)) == len(clashing.columns)
    assert sorted(map(repr, clashing.select(wanted.columns).collect())) == sorted(map(repr, wanted.collect()))
    assert operator(rows.limit(0)).collect() == []


def test_turns_are_read_back_in_their_order(spark):
    """Digests of made-up conversations over many windows equal those of the turns in order."""
    rows = [(c, t, ("user", "assistant")[t % 2], f"\\t{t} </turn> ### x\n" * (t % 5)) for c in (1, 2) for t in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = {r.conv_id: r for r in chat.read_back(chat.format_windows(turns, new_tokens=50, history_tokens=20)).collect()}
    for conv in (1, 2):
        mine = [(role, text) for c, _, role, text in rows if c == conv]
        whole, learned = "".join(f"{r}\n{t}\n" for r, t in mine), "".join(t for r, t in mine if r == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, learned)]
        assert [found[conv].turns_sha256, found[conv].loss_sha256] == digests
        assert (found[conv].n_turns, found[conv].loss_chars) == (40, len(learned))
