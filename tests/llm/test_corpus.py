"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cardlake.llm import components, decontamination, html, identifiers, licenses, mixing, perplexity, quality, queries, simhash, transcripts, urls

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up rows: repeated and near-equal texts, NULL and empty ones, NULL ids, an extra column.
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 7))) for _ in range(60)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 200))) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", (texts[2] + "\n") * 3, None, "", " \t\n", "x", "😀 " * 30, "A" * 50_000]
    rows = [(k, t, ["en", "de", None][k % 3], ["s1", "s2", "é", None][k % 4], k) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "en", "s1", 1), (None, None, None, None, None)], DOCS)


def test_fingerprints_and_groups(docs):
    def brute(text):
        words = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))

    rows = simhash.near_duplicates(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    prints = {r.doc_id: r.fp % 2**64 for r in rows if r.doc_id is not None}
    assert len(rows) == docs.count() and prints == {k: brute(t) for k, t in texts.items()}
    for r in rows:
        if r.doc_id is not None:
            group, todo = {r.doc_id}, [r.doc_id]
            while todo:
                one = todo.pop()
                new = {k for k in prints if (prints[k] ^ prints[one]).bit_count() <= 4} - group
                group |= new
                todo += new
            assert r.component_id == min(group)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.root for r in rows})


@pytest.mark.parametrize("cuts", [None, 3, 5, 6, 7])
def test_links_between_close_fingerprints(spark, cuts):
    pick = random.Random(1)
    values = [pick.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 6))) for v in values for _ in range(4)]
    signed = [v - 2**64 if v >= 2**63 else v for v in dict.fromkeys(values)]
    found = {(r.a, r.b) for r in simhash.links_between(spark.createDataFrame([(v, v) for v in signed], "fp long, part long"), 4, cuts).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}


def test_signatures_are_never_broadcast(spark):
    """Each fingerprint has dozens of signatures, so the index outgrows what its table's size lets the planner expect."""
    parts = spark.range(100).select(F.col("id").alias("fp"), F.col("id").alias("part"))
    plan = simhash.links_between(parts, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_larger_corpora_get_longer_signatures():
    kept = [min(mask.bit_count() for mask, _ in simhash.signature_masks(4, simhash.best_cuts(n, 4))) for n in (10**5, 10**9, 10**11)]
    assert kept[0] == 20 and kept == sorted(set(kept))


def test_connected_components(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 102), (101, 102), (7, 7), (None, 3)]
    found = dict(components.connected(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 1 for k in range(2, 41)} | {101: 100, 102: 100}


def test_rounds_of_components_have_small_plans(spark):
    edges = spark.createDataFrame([(2, 1)], "a long, b long")
    step = components._stars(components._stars(edges, larger=True), larger=False)
    assert step._jdf.queryExecution().optimizedPlan().collectLeaves().size() <= 4


def test_text_statistics(docs):
    rows = {r.doc_id: r for r in perplexity.quality_rules(docs).collect() if r.doc_id is not None}
    for doc in docs.where("doc_id is not null").collect():
        text = doc.text or ""
        words = SPACE.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        many = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(8)}
        lines = Counter(x for x in text.split("\n") if SPACE.search(x))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(covered))
        r = rows[doc.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_language_model_sums_to_one():
    pick = np.random.default_rng(2)
    symbols = pick.integers(0, 12, (4000, 4), np.uint64)
    packed = sum(symbols[:, k] << np.uint64(16 * (3 - k)) for k in range(4))
    counts = [np.unique(packed[:3000], return_counts=True)]
    for order in (3, 2, 1):
        counts.insert(0, np.unique(perplexity.last(counts[0][0], order), return_counts=True))
    cuts = [perplexity.discounts([int((n == k).sum()) for k in (1, 2, 3, 4)]) for _, n in counts]
    levels = perplexity.kneser_ney(counts, cuts)
    for context in [int(packed[0]) >> 16, int(packed[3500]) >> 16, 123456789]:
        logp = perplexity.log_probability(levels, np.uint64(context << 16) + np.arange(1 << 16, dtype=np.uint64))
        assert abs(np.exp(logp.astype(float)).sum() - 1) < 1e-3


def test_languages_have_models_of_their_own_in_any_number_of_pieces(spark):
    # Made-up words: texts in two scripts, and texts whose letters were shuffled.
    pick = random.Random(4)
    lexicon = {"ru": "река берег дерево вода город улица дорога зима лето солнце".split(), "zh": "河流 岸边 树木 城市 街道 道路 冬天 夏天 太阳 月亮".split()}
    text = lambda lang: " ".join(pick.choices(lexicon[lang], k=60))
    shuffled = lambda t: "".join(pick.sample(t, len(t)))
    rows = [(k, text(lang), lang) for k, lang in enumerate(["ru", "zh"] * 60)]
    rows += [(1000, text("zh"), "ru"), (1001, text("ru"), "zh"), (1002, shuffled(text("ru")), "ru"), (1003, shuffled(text("zh")), "zh")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found, pieces = ({r.doc_id: r.log_perplexity for r in perplexity.scored(docs, most).collect()} for most in (10**6, 200))
    assert min(found[k] for k in range(1000, 1004)) > 1.5 * max(found[k] for k in range(120))
    assert found == {k: pytest.approx(v) for k, v in pieces.items()}
    kept = {r.doc_id: r.kept for r in perplexity.quality_rules(docs).collect()}
    assert not any(kept[k] for k in range(1000, 1004)) and sum(kept.values()) > 100


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and Counter(rows) == Counter(mixing.mix(docs).collect())
    assert all(r.taken <= 2 * r.size for r in rows)
    by_source = {r.target: r.source_size for r in rows}
    assert sum(by_source) == pytest.approx(1.5 * sum(by_source.values()))
    for target in by_source:
        part = [r for r in rows if r.target == target]
        assert abs(sum(r.taken for r in part) - target) <= max(r.size for r in part) / 2
    assert mixing.mixed(docs).count() == sum(r.copies for r in rows)


def test_leaks_with_edits(spark):
    pick = random.Random(3)
    words = lambda n: " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n))
    passages = [words(40) for _ in range(8)]
    edited = passages[1][:60] + "zz" + passages[1][61:150] + passages[1][151:]
    texts = [words(50) + ". " + passages[0].upper() + "! " + words(9), words(900) + " " + edited, passages[2][:100], words(300), None, "", passages[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(passages), (98, None), (99, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (6, 3)}
    assert found[0, 0].edits == 0 and texts[0][found[0, 0].start : found[0, 0].end].lower() == passages[0]
    assert found[1, 1].edits == 3
    assert [r.doc_id for r in decontamination.drop_leaks(docs, benchmark).orderBy("doc_id").collect()] == [2, 3, 4, 5]


def test_short_passages_match_whole_words(spark):
    texts = ["He asked: what is the  capital of FRANCE? Nobody knew what is the capital of France.", "What is the capital of Frances?", "Somewhat is the capital of France", "Name it", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "what is the capital of France"), (3, "name it!"), (4, "?!"), (5, ""), (6, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (texts[r.doc_id][r.start : r.end], r.edits) for r in decontamination.leaks(docs, benchmark).collect()}
    question = ("what is the  capital of FRANCE", 0)
    assert found == {(0, 1): question, (0, 2): question, (3, 3): ("Name it", 0)}
    assert [r.doc_id for r in decontamination.drop_leaks(docs, benchmark).orderBy("doc_id").collect()] == [1, 2, 4, 5]


def test_quality_on_held_out_texts(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefg", k=5))
    good = lambda: " ".join(word() for _ in range(40)) + "."
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(40))
    texts = [(good() if k % 4 else bad()) for k in range(400)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    model = quality.train(docs, labels)
    rows = docs.select("doc_id", quality.scorer(model)("text").alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 4 > 0) for r in rows if 200 <= r.doc_id < 400)
    assert all(0 <= r.s <= 1 for r in rows)
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == len(texts)


def test_formats_match_their_patterns():
    def brute(text):
        found = [(0, m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(1, m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[ -]", "", m[0])
            if 16 <= len(digits) <= 19 and identifiers.luhn(digits):
                found.append((2, m.start(), m.end()))
        return found + [(3, m.start(), m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]

    pick = random.Random(6)
    for letters, size in (("a1@.+-  25(%4é3", 45), ("1234567890 -", 60)):
        for _ in range(5000):
            text = "".join(pick.choices(letters, k=pick.randint(0, size)))
            assert identifiers.formatted(text) == brute(text)
    assert identifiers.luhn("4111111111111111") and not identifiers.luhn("4111111111111112")


def test_identifiers_are_counted_by_kind(spark, tmp_path):
    # Addresses and numbers made up for the test.
    texts = ["a@b.example c@d.example e@f.example", "10.0.0.1 then 10.0.0.2", "4111 1111 1111 1111", "call +49 30 1234567 or x@y.example", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.find_identifiers(spark, str(tmp_path)).orderBy("doc_id").collect()
    counts = [(r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in rows]
    assert counts == [(3, 0, 0, 0), (0, 2, 0, 0), (0, 0, 1, 0), (1, 0, 0, 1), (0, 0, 0, 0)]


def test_contexts_discover_identifiers(spark):
    # Made-up numbers: five known phone numbers and one local number in the same context.
    texts = [f"{w} please call us at +1 (555) 010-{k}234 after noon" for k, w in enumerate("abcde")] + ["please call us at 555-0199 after noon", "page 12345 of it", None]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    found = {r.doc_id: r.found for r in identifiers.identifiers(docs).collect()}
    assert [tuple(s) for s in found[5]] == [(3, 18, 26)] and not any(found[k] for k in found if k != 5)
    masked = {r.doc_id: r for r in identifiers.mask_identifiers(docs).collect()}
    assert masked[5].text == "please call us at <phone> after noon" and masked[5].n_chars == 36 and masked[7].text is None


def test_contexts_discover_identifiers_of_any_form(spark):
    # Made-up numbers and addresses: known ones in two contexts, others in forms that no format covers.
    known = [f"{w} please call us at +1 (555) 010-{k}234 after noon" for k, w in enumerate("abcdefghi")]
    known += [f"{w} now write to me via {w}{w}@example.com for more news" for w in "abcdefghi"]
    phones = ["555 010 9999", "030.123.4567", "(555) 010-9999", "5550199"]
    emails = ["jane@localhost", "jane.doe[at]example.com"]
    texts = known + [f"please call us at {x} after noon" for x in phones] + [f"now write to me via {x} for more news" for x in emails] + ["a well-known, plain text### with 12 words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in identifiers.mask_identifiers(docs).orderBy("doc_id").collect()][len(known) :]
    assert masked == ["please call us at <phone> after noon"] * 4 + ["now write to me via <email> for more news"] * 2 + texts[-1:]
    assert [m["value"] for m in identifiers.mentions("555 010 9999 10.0.0.1 well-known it's end.")[1]] == ["10.0.0.1", "555 010 9999"]


def test_main_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Head &amp; line</h1><p>One, <b>two</b>  three.<p>Four.<br>Five.<script>var x="</p>";</script></article>
    <div id="comments"><p>A long reader comment, with many words, commas, and marks.</p></div><footer>End</footer>"""
    assert html.main_text(page) == "Head & line\nOne, two three.\nFour. Five."
    assert html.main_text(None) == html.main_text("") == html.main_text("<p></p>") == ""
    assert html.main_text("<div>" * 20_000 + "deep") == "deep"


def test_wrappers_named_like_asides_keep_their_text():
    story = "".join(f"<p>Sentence {k} of the story, which is long enough, ends here.</p>" for k in range(6))
    text = "\n".join(f"Sentence {k} of the story, which is long enough, ends here." for k in range(6))
    side = '<div class="sidebar"><ul><li>Link</li><li>Other link</li></ul></div>'
    comments = '<div id="comments">' + "<p>A reader comment, as long as a paragraph of the story, or longer.</p>" * 9 + "</div>"
    for start in ('<div class="with-sidebar">', '<div id="page" class="has-header"><div class="header">Site</div>', '<div class="search-result">'):
        assert html.main_text(f"<body>{start}<div>{story}</div>{side}</div><div>Imprint</div></body>") == text
        assert html.main_text(f"<body>{start}<article>{story}</article>{side}{comments}</div></body>") == text
    assert html.main_text(f'<body><div class="cookie-notice">We use cookies.</div><div class="with-sidebar">{story}</div></body>') == text


def test_pages_with_tags_left_open():
    story = "".join(f"<p>Sentence {k} of the story, which is long enough, ends here.</p>" for k in range(6))
    text = "\n".join(f"Sentence {k} of the story, which is long enough, ends here." for k in range(6))
    assert html.main_text(f"<html><head><title>T</title><meta charset=utf-8><body>{story}</body></html>") == text
    assert html.main_text(f"<head><title>T</title><div>{story}</div>") == text
    assert html.main_text(f'<body><form action="/page">{story}<input name="state"></form></body>') == text
    assert html.main_text(f"<body><form><label>Search the site</label></form><article>{story}</article></body>") == text
    assert html.main_text(f"<body>{story}<!-- x <p>rest") == text
    header = "<header><h1>Headline</h1><p>By somebody, today.</p></header>"
    assert html.main_text(f"<body><header><h2>Site</h2></header><article>{header}{story}</article></body>") == "Headline\n" + text


def test_url_rules(spark):
    cases = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
        "http://x.com/": ("x.com", "/", "com/"),
        "http://x.net/es/5#t": ("x.net", "/es/5", "net/es/"),
        "http://x.com": ("x.com", "", None),
        "http://xcom/a": ("xcom", "/a", None),
        "nothing": ("", "", None),
        None: ("", "", None),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(cases)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in urls.judge(pages).collect()}
    assert [(rows[k].host, rows[k].path, rows[k].rule) for k in range(len(cases))] == list(cases.values())
    assert all(r.verdict in ("allow", "block") for r in rows.values())


def test_url_trees_learn_from_spared_paths_and_given_labels(spark):
    # Made-up hosts, alike but for their suffix: rules judge .com and parts of .net, nothing is known about .org.
    places = [(h, s) for h in ("a{}.example.com", "b{}.example.net", "c{}.example.org") for s in ("en", "de", "es", "fr")]
    urls_ = [f"https://{h.format(k)}/{s}/{k}.html" for k in range(60) for h, s in places]
    pages = spark.createDataFrame(list(enumerate(urls_)), "page_id long, url string")
    judged = urls.judge(pages).collect()
    assert {r.verdict for r in judged if r.rule is None and r.host.endswith(".net")} == {"allow"}
    unknown = [r.verdict for r in judged if r.host.endswith(".org")]
    assert unknown.count("allow") >= 0.9 * len(unknown)
    assert {r.rule for r in judged} == {None, "com/", "example.com/en/", "net/es/", "net/fr/"}

    # Long query strings are unwanted, whatever the host; a third of the URLs has no label.
    long = [f"{u}?a={k}&b={k}&c={k}" if k // 3 % 2 else u for k, u in enumerate(urls_)]
    pages = spark.createDataFrame([(k, u, None if k % 3 == 0 else float(k // 3 % 2)) for k, u in enumerate(long)], "page_id long, url string, unwanted double")
    judged = urls.judge(pages, rules=(), label=F.col("unwanted")).collect()
    assert all((r.verdict == "block") == bool(r.page_id // 3 % 2) for r in judged)


def test_license_rules(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    texts = [mit, "Prose\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.", "No license here.", None, ""]
    found = {r.doc_id: r.licenses for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: ["MIT"], 1: ["MIT", "CC-BY-NC-4.0"]}


def test_official_notices_in_any_line_wrap(spark):
    free = "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    asf = (
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information"
        " regarding copyright ownership. The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with"
        " the License. You may obtain a copy of the License at"
    )
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    notices = {
        free.format("This program", ";", "General Public License", ";", "2"): ["GPL-2.0-or-later"],
        free.format("This program", ":", "General Public License", ",", "3"): ["GPL-3.0-or-later"],
        free.format("This library", ";", "Lesser General Public License", ";", "2.1"): ["LGPL-2.1-or-later"],
        free.format("This program", ":", "Affero General Public License", ",", "3"): ["AGPL-3.0-or-later"],
        asf: ["Apache-2.0"],
        isc: ["ISC"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at": ["MPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0": ["MIT", "Apache-2.0", "GPL-2.0-only"],
    }
    cases = []
    for notice, expected in notices.items():
        for width in (1000,) if "SPDX" in notice else (30, 47, 60, 72, 1000):
            lines = textwrap.wrap(notice, width)
            cases += [("\n".join(lines), expected), ("/*\n * Copyright 2020 Somebody\n *\n" + "".join(f" * {x}\n" for x in lines) + " */", expected)]
    found = {r.doc_id: r.licenses for r in licenses.scan(spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")).collect()}
    assert found == {k: expected for k, (_, expected) in enumerate(cases)}


@pytest.mark.parametrize("owner", ["the copyright holder", "Example Inc.", "the University of Somewhere, Ltd.", "J. Doe"])
def test_notices_that_protect_any_name(spark, owner):
    # The owners are made up.
    conditions = [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        f"3. Neither the name of {owner} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ]
    texts = ["\n".join(conditions), "\n".join("\n".join(textwrap.wrap(c, 60)) for c in conditions), "\n".join(conditions[:3])]
    found = {r.doc_id: r.licenses for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: ["BSD-3-Clause"], 1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"]}


def test_answers_keep_their_markdown(spark):
    # Made-up chats: headings, notes and code in an answer; speakers with names of their own.
    answer = "# Introduction\n\nIt is hot.\n\n**Warning:** hot\n\nNote: see below.\n\n```\nkey: value\n```"
    chats = [f"User: Explain it.\n\nAssistant: {answer}\n\nUser: Thanks.\n\nAssistant: Any time.", "Maria: Who is there?\n\nHelper: It is me.\n\nMaria: Come in."]
    rows = {r.conv_id: r.turns for r in transcripts.format_chats(spark.createDataFrame(list(enumerate(chats * 20)), "conv_id long, text string")).collect()}
    assert [tuple(t) for t in rows[0]] == [("user", "Explain it."), ("assistant", answer), ("user", "Thanks."), ("assistant", "Any time.")]
    assert [tuple(t) for t in rows[1]] == [("user", "Who is there?"), ("assistant", "It is me."), ("user", "Come in.")]


def test_transcript_roles(spark):
    # Made-up chats with different markers, one turn without a marker.
    chats = ["User: Hi, who are you?\n\nAssistant: A helper.\nAt your service.\n\nUser: Thanks.", "Q: Why?\n\nBecause it is so.\n\nQ: Really?\n\nA: Yes.", None, " \n"]
    rows = {r.conv_id: r for r in transcripts.format_chats(spark.createDataFrame(list(enumerate(chats)), "conv_id long, text string")).collect()}
    assert [tuple(t) for t in rows[0].turns] == [("user", "Hi, who are you?"), ("assistant", "A helper.\nAt your service."), ("user", "Thanks.")]
    assert [t.role for t in rows[1].turns] == ["user", "assistant", "user", "assistant"]
    assert rows[2].turns == rows[3].turns == [] and rows[2].chat == ""


def test_columns_of_any_name_come_through(spark):
    # Made-up texts; the extra columns are named like those that the operators add for themselves.
    names = ["_key", "_found", "_row", "_doc", "_source", "_low", "key", "found", "known", "masked", "doc", "root", "fp", "size", "weight", "item_id", "quality"]
    texts = ["Write to jane@example.com about the river and the old bridge.", "Nothing of note happened on that long and quiet afternoon.", None]
    rows = [(k, t, "s", 1, *[f"{n}{k}" for n in names]) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", "n_chars", *names])
    benchmark = spark.createDataFrame([(1, "a passage that none of the documents holds anywhere")], "item_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int")
    results = {
        "quality": quality.drop_low_quality(table, labels),
        "near duplicates": simhash.drop_near_duplicates(table),
        "leaks": decontamination.drop_leaks(table, benchmark),
        "identifiers": identifiers.mask_identifiers(table),
        "mix": mixing.mixed(table, share=1, most=1).drop("copy"),
    }
    for name, result in results.items():
        found = {r.doc_id: r for r in result.collect()}
        assert result.columns == table.columns and len(found) >= 2, name
        assert all(r[4:] == rows[k][4:] for k, r in found.items()), name
    assert {r.doc_id: r.text for r in results["identifiers"].collect()}[0] == "Write to <email> about the river and the old bridge."


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [simhash.near_duplicates(none), perplexity.quality_rules(none), mixing.mix(none), decontamination.leaks(none, benchmark), identifiers.identifiers(none)]
    results += [quality.drop_low_quality(none, labels), urls.judge(pages), html.extract(pages), licenses.scan(none), transcripts.format_chats(none.select(F.col("doc_id").alias("conv_id"), "text"))]
    assert [r.count() for r in results] == [0] * len(results)
