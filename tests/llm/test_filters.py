"""Quality, license, URL, benchmark, copy and repeat operators against brute force and worked examples."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from decoupling.llm import decontamination, license_scan, near_copies, quality_classifier, quality_rules, repeated_text, url_filter
from decoupling.llm.components import component_roots
from decoupling.llm.words import words_of

from .conftest import prose


def _by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_near_copies_match_brute_force(frame, odd_rows):
    rows = [*odd_rows, *((100 + k, prose(k % 7, 80 - k % 3)) for k in range(40))]
    found = _by_id(near_copies.near_copy_groups(frame(rows)))
    prints = {i: near_copies.fingerprint(t or "") for i, t in rows if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: found[i].component_id for i in prints} == group
    assert found[4].fingerprint == 0 and found[2].component_id == 1


def test_close_pairs_find_every_distance_within_the_limit(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for limit in (1, 2, 3):
        pairs = {(a, b) for a, b in combinations(sorted(signed), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= limit}
        assert {tuple(r) for r in near_copies.close_pairs(df, limit).collect()} == pairs


def test_close_pairs_of_many_fingerprints_are_not_gathered_on_the_driver(spark):
    plan = near_copies.close_pairs(spark.range(9).withColumnRenamed("id", "fingerprint"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (1, 2)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_windows_are_found_whole(spark, frame):
    item, short = prose(50, 14), "Zwei Wörter!"
    items = spark.createDataFrame([(1, item, 0), (2, short, 0), (3, None, 0), (4, "--", 0), (2, short, 0)], "item_id long, text string, n_hit int")
    tail = " ".join(item.split()[4:])
    docs = [(1, f"before {item.upper()} after"), (2, f"x {tail}, y"), (3, " ".join(item.split()[:9])), (4, "zwei, wörter zwei"), (5, None), (5, None), (None, item)]
    found = decontamination.benchmark_hits(frame(docs), items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found) == [
        (0, 14, 14, ("1",)), (1, 16, 14, ("1",)), (2, 12, 10, ("1",)), (3, 9, 0, ()), (4, 3, 2, ("2",)), (5, 0, 0, ()), (5, 0, 0, ()),
    ]
    assert decontamination.benchmark_hits(frame(docs), items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(frame([]), items).count() == 0


def test_more_passes_find_the_same(spark, frame, monkeypatch):
    items = spark.createDataFrame([(k, prose(k, 15)) for k in range(6)], "item_id long, text string")
    docs = frame([(k, f"{prose(k, 15)} {prose(k + 1, 15)}") for k in range(6)])
    once = sorted((r.doc_id, r.n_hit, r.item_ids) for r in decontamination.benchmark_hits(docs, items).collect())
    monkeypatch.setattr(decontamination, "PASS_WINDOWS", 10)
    assert sorted((r.doc_id, r.n_hit, r.item_ids) for r in decontamination.benchmark_hits(docs, items).collect()) == once


def test_a_window_of_very_many_items_is_searched_in_parts(spark, frame, monkeypatch):
    template = prose(70, 10)
    items = spark.createDataFrame([(k % 60, f"{template} {template}") for k in range(120)], "item_id long, text string")
    index, sizes = decontamination._index, []
    monkeypatch.setattr(decontamination, "PASS_WINDOWS", 60)
    monkeypatch.setattr(decontamination, "_index", lambda docs, windows: sizes.append(windows.count()) or index(docs, windows))
    found = decontamination.benchmark_hits(frame([(1, f"so: {template}"), (2, prose(71, 30))]), items).collect()
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in found} == {1: (10, sorted(map(str, range(60)))), 2: (0, [])}
    assert sum(sizes) == 600 and max(sizes) < 120


def test_repeated_passages_go_and_the_first_stays(frame, odd_rows):
    passage = prose(60, 72)
    rows = [*odd_rows, (20, f"{prose(61, 27)} {passage}\n{prose(62, 27)}"), (21, f"{prose(63, 27)}\n{passage} {prose(64, 27)}"), (22, prose(65, 90))]
    docs = frame(rows)
    passages = repeated_text.repeated_passages(docs)
    cut = repeated_text.without_passages(docs, passages)
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == docs.columns and cut.count() == len(rows)
    given = dict(rows)
    assert [texts[i] for i in (1, 4, 5, 20, 22)] == [given[i] for i in (1, 4, 5, 20, 22)]
    assert texts[2].split() == [] and "changed." in texts[3]
    assert passage not in texts[21] and prose(63, 27) in texts[21] and prose(64, 27) in texts[21]
    span = next(r for r in passages.collect() if r.doc_id == 21)
    assert given[21][span.start : span.end].strip() == passage and span.first_ids == [20]
    assert repeated_text.repeated_passages(frame([])).count() == 0


def test_repeated_passages_may_begin_and_end_inside_sentences(frame):
    words = prose(90, 45).split()
    shared = " ".join(words[3:33])  # two whole sentences of nine words, and six words on either side
    rows = [(None, " ".join(words)), (1, f"Something else {shared} goes on."), (2, f"{shared} and ends"), (3, " ".join(words[9:27]))]
    docs = frame(rows)
    passages = repeated_text.repeated_passages(docs)
    found = {r.doc_id: r for r in passages.collect()}
    assert {i: dict(rows)[i][r.start : r.end].strip() for i, r in found.items()} == {1: shared, 2: shared}
    assert {r.n_words for r in found.values()} == {30}
    assert {r.doc_id: r.text.split() for r in repeated_text.without_passages(docs, passages).collect()}[1] == "Something else goes on.".split()


def test_texts_are_read_again_only_where_a_passage_may_go_on(frame, monkeypatch):
    passage, asked = prose(94, 27), []
    unit_words = repeated_text.unit_words
    monkeypatch.setattr(repeated_text, "unit_words", lambda docs, wanted: asked.extend(wanted.collect()) or unit_words(docs, wanted))
    docs = frame([(1, f"Before it.\n{passage}\nThese words follow."), (2, f"Ahead of this.\n{passage}\nThese words differ."), (3, passage)])
    found = {r.doc_id: r.n_words for r in repeated_text.repeated_passages(docs).collect()}
    assert found == {2: 29, 3: 27}
    assert {(r.doc_id, r.unit) for r in asked} == {(1, 4), (2, 4)}


def test_first_occurrences_stay_whole_beside_repeats(frame):
    lines = [f"{prose(k, 8)} total" for k in (91, 92, 93)]
    docs = frame([(1, "\n".join([*lines, *lines[1:], *lines[1:]]))])
    cut = repeated_text.without_passages(docs, repeated_text.repeated_passages(docs)).collect()
    assert cut[0].text.split() == " ".join(lines).split()


def test_rules_learn_whom_to_trust(frame, odd_rows):
    good = [(k, prose(k, 60 + k)) for k in range(100, 200)]
    bad = [(k, " ".join(w + "$$$" for w in prose(k, 60).split())) for k in range(200, 215)] + [(k, "same " * k) for k in range(215, 230)]
    found = _by_id(quality_rules.judged_documents(frame([*odd_rows, *good, *bad])))
    assert all(found[i].kept for i, _ in good) and not any(found[i].kept for i, _ in bad)
    assert found[9].n_repeat_words == 400 and found[4].n_words == 0
    assert quality_rules.judged_documents(frame([])).count() == 0


def test_clean_documents_stay_where_most_are_junk(frame):
    good = [(k, prose(k, 60 + k)) for k in range(40)]
    junk = [(k, "$$$ ### " * k) for k in range(100, 130)] + [(k, None) for k in range(130, 160)]
    found = _by_id(quality_rules.judged_documents(frame([*good, *junk])))
    assert {i for i, row in found.items() if row.kept} == {i for i, _ in good}
    assert min(found[i].quality for i, _ in good) > max(found[i].quality for i, _ in junk)


@pytest.mark.parametrize("n_junk", [20, 300])
def test_a_rule_without_agreement_loses_its_say(frame, monkeypatch, n_junk):
    # The added rule rejects every third document, whatever it says.
    monkeypatch.setitem(quality_rules.RULES, "noise", ("n_words % 3", "1", 2))
    good = [(k, prose(k, 60 + k)) for k in range(200)]
    kinds = (lambda k: " ".join(f"{w}$$$" for w in prose(k, 60 + k % 9).split()), lambda k: "same words again " * (30 + k % 9), lambda k: None)
    junk = [(1000 + k, kinds[k % 3](k)) for k in range(n_junk)]
    found = _by_id(quality_rules.judged_documents(frame([*good, *junk])))
    assert sum(found[i].vote_noise for i, _ in good) > 60
    assert {i for i, row in found.items() if row.kept} == {i for i, _ in good}


def test_repeated_runs_are_counted_exactly():
    words = prose(5, 40).encode().split()
    for doubled in ([], words[3:10], words[3:11], words[3:15]):
        text = words + [b"x"] + doubled
        windows = [tuple(text[k : k + 8]) for k in range(len(text) - 7)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality_rules._words_in_repeats(text) == len(inside)


def test_classifier_rejects_held_out_junk_and_insults(spark, frame):
    # Invented insults stand for the toxic class.
    kinds = lambda k: (prose(k, 60), 1, 0) if k % 3 else (prose(k, 30) + " you nitwit " + prose(k + 5000, 30), 1, 1) if k % 2 else ("### $$$ " * 30, 0, 0)
    made = {k: kinds(k) for k in range(300)}
    docs = frame([(k, text) for k, (text, _, _) in made.items()] + [(None, None), (900, "")])
    labels = spark.createDataFrame([(k, q, t, "x") for k, (_, q, t) in made.items() if k < 200], "doc_id long, quality int, toxic int, text string")
    found = _by_id(quality_classifier.judged_documents(docs, labels))
    assert len(found) == 302
    held_out = [found[k].kept == (q == 1 and t == 0) for k, (_, q, t) in made.items() if k >= 200]
    assert np.mean(held_out) > 0.97
    assert quality_classifier.judged_documents(docs, labels.limit(0)).where("kept").count() == 302
    assert quality_classifier.judged_documents(frame([]), labels).count() == 0


def test_license_phrases_and_notices(frame, odd_rows):
    rows = [
        (30, "Some words.\nLicensed under the Apache License, Version 2.0.\nMIT-License"),
        (31, "apache licenses, submit license"),
        (32, "licensed under an Apache license version 2"),
        (33, "CC BY cc, by"),
    ]
    found = _by_id(license_scan.license_labels(frame([*odd_rows, *rows])))
    view = lambda i: (found[i].n_words, found[i].n_phrases, found[i].first_word, found[i].last_word, found[i].labels, round(found[i].score, 3))
    assert view(30) == (12, 2, 5, 10, ["apache", "apache-2.0", "mit"], 1.0)
    assert view(31) == (4, 0, None, None, [], 0.0)
    assert view(32) == (7, 1, 3, 3, ["apache"], 0.0)  # six of the notice's eight words are too few
    assert view(33) == (4, 2, 0, 2, ["cc-by"], 0.0)
    assert all(found[i].n_words == len(words_of(t or "")) for i, t in odd_rows)
    assert license_scan.license_labels(frame([])).count() == 0


def test_wrapped_notices_are_found(frame):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    rows = [
        (1, f"Copyright. All rights reserved.\n\n{bsd}\nthe following conditions are met:"),
        (2, "This work is licensed under the GNU General Public\nLicense, version 3"),
        (3, "\n".join(f" * {word}" for word in license_scan.NOTICES["mit-permission"].split())),
        (4, f"{prose(80, 300)} {bsd}\n{prose(81, 300)}"),
        (5, bsd.replace("\n", f"\n{prose(82, 20)}\n")),
    ]
    found = _by_id(license_scan.license_labels(frame(rows)))
    assert [found[i].labels for i in range(1, 6)] == [["bsd-conditions"], ["gpl", "gpl-3.0"], ["mit-permission"], ["bsd-conditions"], []]
    assert [found[i].score for i in range(1, 6)] == [1, 1, 1, 1, 0]


def test_notices_match_a_search_of_every_block(frame):
    notices = {"short": "released under the mit license", "long": "one two three four five six seven eight nine ten eleven twelve"}
    rng = random.Random(6)
    vocabulary = sorted({w for n in notices.values() for w in n.split()} | {"x", "y"})
    texts = {k: rng.choices(vocabulary, k=rng.randint(0, 60)) for k in range(150)}
    for k in range(0, 150, 3):  # notices with a word changed, left out or added
        words = rng.choice(list(notices.values())).split()
        place = rng.randrange(len(words))
        words[place : place + rng.randint(0, 1)] = rng.choice([[], ["x"], [words[place]]])
        texts[k][5:5] = words
    expected = {}
    for k, words in texts.items():
        for label, notice in notices.items():
            known, span = set(notice.split()), -(-10 * len(notice.split()) // 9)
            most = max((len(known & set(words[i : i + span])) for i in range(len(words))), default=0)
            if most >= 0.9 * len(known):
                expected[k, label] = most / len(known)
    found = license_scan.contained_notices(frame([(k, "\n ".join(w)) for k, w in texts.items()]), notices)
    assert {(r.doc_id, r.label): r.score for r in found.collect()} == expected and len(expected) > 20


def test_prose_about_releases_is_no_notice(frame):
    long = f"Released {prose(83, 400)} the {prose(84, 400)} under a license of MIT"
    rows = [(1, "The band released the record under a new license."), (2, "Released under the new license."), (3, long)]
    assert [r.labels for r in license_scan.license_labels(frame(rows)).collect()] == [[], [], []]


def test_urls_by_rule_and_by_spelling(spark):
    rules = {"good.org/": "allow", "bad.org/": "block", "shop.bad.org/": "allow", "bad.org/ok/": "allow"}
    urls = ["http://a.BAD.org/x", "http://shop.bad.org/x", "https://bad.org/ok/1?a=/", "http://notbad.org/", "http://bad.org", None, "no scheme", "x://Good.org/?q"]
    rng = random.Random(1)
    spam = lambda host, k: f"http://{host}/{rng.randrange(10**9)}/{rng.randrange(10**9)}?id={k}&ref={rng.randrange(10**6)}"
    plain = lambda host, k: f"http://{host}/about"[: 18 + k % 8]
    many = [spam("bad.org", k) for k in range(200)] + [plain("good.org", k) + "/" * (k % 2) for k in range(200)]
    new = [spam("new.info", k) for k in range(50)] + [plain("new.info", 7) for _ in range(50)]
    rows = [(k, url, "kept", "x") for k, url in enumerate([*urls, *many, *new])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    found = {r.page_id: r for r in url_filter.judged_urls(pages, rules).collect()}
    assert [(found[k].rule, found[k].host, found[k].path) for k in range(8)] == [
        ("bad.org/", "a.bad.org", "/x"), ("shop.bad.org/", "shop.bad.org", "/x"), ("bad.org/ok/", "bad.org", "/ok/1"), (None, "notbad.org", "/"),
        (None, "bad.org", ""), (None, "", ""), (None, "", ""), ("good.org/", "good.org", "/"),
    ]
    verdicts = [found[k].verdict for k in range(408, 508)]
    assert verdicts.count("block") == 50 and set(verdicts[:50]) == {"block"}
    only_allowed = url_filter.judged_urls(pages, {"good.org/": "allow"})
    assert only_allowed.where("verdict = 'block'").count() == 0 and url_filter.judged_urls(pages.limit(0)).count() == 0


def test_suffixes_count_all_urls(spark):
    urls = spark.createDataFrame([("org",)] * 120 + [("net",)] * 9, "suffix string")
    assert {tuple(r) for r in url_filter._suffix_statistics(urls).collect()} == {("org", 2.0), ("net", 0.0)}


def test_unseen_rules_are_judged_by_spelling(spark):
    # Made-up addresses: blocked sites have long numbers, whatever their suffix.
    rng = random.Random(8)
    make = lambda host, bad, k: f"http://{host}/{rng.randrange(10**12)}?id={k}" if bad else f"http://{host}/about/page-{'abcde'[k % 5]}"
    hosts = {"one.net": True, "two.net": True, "three.com": False, "four.org": False, "five.net": False}
    rows = [(k, make(host, bad, k)) for host, bad in hosts.items() for k in range(60)]
    pages = spark.createDataFrame([(i, url) for i, (_, url) in enumerate(rows)], "page_id long, url string")
    known = {"one.net/": "block", "two.net/": "block", "three.com/": "allow", "four.org/": "allow"}
    found = url_filter.judged_urls(pages, known).where("rule is null").collect()
    assert len(found) == 60 and {r.verdict for r in found} == {"allow"}


def test_later_urls_count_in_the_next_run(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "pages"
    folder.mkdir()
    urls = [f"http://bad.org/{k}?x={k}" for k in range(30)] + [f"http://good.net/about{k}" for k in range(30)]
    land = lambda name, first, some: pq.write_table(pa.table({"page_id": range(first, first + len(some)), "url": some}), folder / name)
    land("a.parquet", 0, urls)
    pages, rules = spark.read.schema("page_id long, url string").parquet(str(folder)), {"bad.org/": "block", "good.net/": "allow"}
    assert url_filter.judged_urls(pages, rules).count() == 60
    land("b.parquet", 60, [u + "9" for u in urls])
    assert url_filter.judged_urls(spark.read.schema(pages.schema).parquet(str(folder)), rules).count() == 120
