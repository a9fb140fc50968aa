"""The text operators against plain recomputation on small rows made up for the tests."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from finlake.llm import class_model, decontamination, html_text, language_id, license_scan, line_dedup, near_duplicates, quality_rules, source_mix, tool_calls
from finlake.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, kept string, size string, text_hash string"


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, nulls, empty and long texts, repeated rows and clashing columns."""
    rng = random.Random(3)
    texts = [_sentence(rng, rng.choice([1, 2, 3, 60, 80])) for _ in range(40)]
    for at in (3, 9, 21):
        words = texts[at].split() * 2
        texts += [" ".join(words), " ".join([*words[:-1], "edited"]), texts[at].upper()]
    texts += [None, "", " \n\t", "éa " * 30_000, "one\ntwo\none\n", "a b c a b c"]
    rows = [(i, text, ("x", "y", None)[i % 3], "old", "old", "old") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[4], "x", "old", "old", "old")], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _runs(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets, parent = {r.doc_id: _runs(r.text) for r in rows}, {r.doc_id: r.doc_id for r in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (60, 59)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys(range(7, 61), 7)}


def test_quality_measures(docs, empty):
    for r in quality_rules.apply_quality_rules(docs).join(docs.select("doc_id", F.col("text").alias("whole")).distinct(), "doc_id").collect():
        words, lines = (r.whole or "").split(), (r.whole or "").split("\n")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else set(range(len(words)))
        dups = sum(bool(line.split()) and line in lines[:i] for i, line in enumerate(lines))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), dups, len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_recurring_lines_are_removed_and_depleted_documents_rejected(spark):
    rng = random.Random(5)
    notice = _sentence(rng, 60)
    rows = [(i, f"{notice}\n{_sentence(rng, 100 if i else 5)}", "host") for i in range(30)] + [(99, f"{notice}\n{_sentence(rng, 60)}", "other")]
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert not found[0].kept and found[1].kept and notice not in found[1].text
    assert found[99].kept and notice in found[99].text


@pytest.mark.parametrize("own_words", [600, 60, 30])
def test_notice_is_found_however_little_else_there_is(spark, own_words):
    rng = random.Random(12)
    notice, copy = _sentence(rng, 300), _sentence(rng, 80)
    rows = [(i, f"{notice}\n{_sentence(rng, own_words)}", "host") for i in range(40)] + [(100 + i, copy, "copies") for i in range(40)]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert all(r.removed_words == (300 if r.source == "host" else 0) for r in found)
    assert all(r.kept == (r.source == "copies" or own_words == 600) for r in found)


def test_line_dedup_keeps_the_first_passage(spark, docs, empty):
    rng = random.Random(6)
    passage = "\n".join(_sentence(rng, 9) for _ in range(5)) + "\n"
    rows = [(2, f"own start\n{passage}own end"), (1, f"first\n{passage}last"), (3, f"{passage}{passage}"), (4, None), (5, "short")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: f"first\n{passage}last", 2: "own start\nown end", 3: "", 4: None, 5: "short"}
    assert line_dedup.remove_repeated_lines(docs).count() == docs.count()
    assert line_dedup.remove_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("block_words", [200_000, 30])
def test_passages_equal_all_windows(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    rng = random.Random(8)
    word = lambda: rng.choice("abc")
    items = [(f"i{k}", " ".join(word() for _ in range(rng.choice([0, 3, 12, 13, 20])))) for k in range(9)] + [("none", None)]
    texts = [" ".join(word() for _ in range(n)) for n in (0, 5, 40, 200, 400)] + [None, f"x {items[4][1].upper()}; y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.decontaminate(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    windows = {}
    for name, text in items:
        words = (text or "").split()
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(name)
    for r in found:
        words = decontamination.words_of((texts[r.doc_id] or "").encode())
        words, hit, names = [w.decode() for w in words], set(), set()
        for window, held in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit, names = hit | set(range(i, i + len(window))), names | held
        assert (r.n_words, r.n_hit, r.hit_items) == (len(words), len(hit), sorted(names))


def test_spans_are_cut_from_the_text():
    assert decontamination.without_spans("Keep this. Drop THESE words, not é this", [[2, 5]]) == "Keep this. , not é this"


def test_mix_meets_targets(docs, empty):
    found = source_mix.plan_mix(docs).collect()
    assert all(r["size"] == len((r.text or "").split()) for r in found)
    sizes = {r.source: r.source_size for r in found}
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    again = {(r.doc_id, r.text): r.copies for r in source_mix.plan_mix(docs).collect()}
    assert all(again[r.doc_id, r.text] == r.copies <= 2 for r in found)
    assert source_mix.mix_sources(docs).count() == sum(r.copies for r in found)
    assert source_mix.plan_mix(empty).count() == 0


def test_languages_are_learned_from_more_rows_than_the_sample_holds(spark):
    rows = spark.range(3000).selectExpr("repeat(IF(id % 3 = 0, 'abc cab ', 'xyz zyx '), 5) AS text", "IF(id % 3 = 0, 'a', 'x') AS lang", "IF(id % 7 = 0, NULL, xxhash64(id)) AS order")
    model = language_id.fit_languages(rows)
    assert set(model.languages) == {"a", "x"}
    tests = spark.createDataFrame([("a", "cab abc"), ("x", "zyx xyz")], "lang string, text string")
    assert all(r.lang == r.lang_pred for r in language_id.identify_languages(tests, model).collect())


def test_languages_are_told_apart(spark):
    rng = random.Random(9)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(make(letters), lang, i) for i in range(40) for letters, lang in (("abcde", "aa"), ("fghij", "ff"), ("éèàùç", "ee"))]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string, order bigint"))
    tests = spark.createDataFrame([("aa", make("abcde")), ("ee", make("éèàùç").upper()), ("und", "12 !?"), ("und", None), ("und", "")], "lang string, text string")
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in language_id.identify_languages(tests, model).collect())
    assert language_id.identify_languages(tests, model, min_cosine=1.01).where("lang_pred != 'und'").count() == 0
    odd = spark.createDataFrame([(1, rows[0][0], "own"), (1, rows[0][0], "own"), (2, make("vwxyz"), "own"), (3, "² ① ½", "own")], "n int, text string, score string")
    judged = language_id.identify_languages(odd, model)
    assert judged.columns == ["n", "text", "lang_pred", "score", "rejected"]
    assert sorted((r.n, r.rejected, r.lang_pred == "und") for r in judged.collect()) == [(1, False, False), (1, False, False), (2, True, False), (3, True, True)]
    for text in (make("abfgh"), make("fghéè"), make("abcdefghij")):
        vector = language_id.ngram_counts(text).astype(float) * model.idf
        cosines = [sum(a * b for a, b in zip(vector, middle, strict=True)) / sum(a * a for a in vector) ** 0.5 for middle in model.centroids.tolist()]
        (name,), (cosine,), _ = model.nearest(language_id.ngram_counts(text)[None])
        assert name == model.languages[cosines.index(max(cosines))] and abs(cosine - max(cosines)) < 1e-5
    nothing = language_id.fit_languages(spark.createDataFrame([], "text string, lang string, order bigint"))
    assert {r.lang_pred for r in language_id.identify_languages(tests, nothing).collect()} == {"und"}


def test_class_model_beats_single_words_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLASSES", 4)
    rng = random.Random(10)
    nouns, verbs = ([f"{kind}{i}" for i in range(30)] for kind in ("noun", "verb"))
    rows = [(i, i % 5 == 0, " ".join(rng.choice((nouns, verbs)[k % 2]) for k in range(20))) for i in range(200)] + [(900, True, None), (901, False, ""), (902, True, "unseen words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, held_out boolean, text string")
    model, words = class_model.fit_classes(docs.where("NOT held_out"))
    found = {r.doc_id: r for r in class_model.score_texts(docs, model, words).collect()}
    assert len(found) == len(rows) and found[900].n_tokens == 1 and found[902].n_known == 1
    held = [found[i] for i in range(0, 200, 5)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.25 * sum(r.n_tokens for r in held)


def test_main_text_of_pages():
    page = (
        "<!DOCTYPE html><title>t</title><body><nav><p>menu</nav><div class='cookie-banner'>ok?</div><article><h1>A &amp;\n B</h1>"
        "<p>one<br>two <b>bold<p>three<script>var t='</p>'</script><!-- x --><section id=comments><p>me too</section></article><aside>ad</aside>"
    )
    assert html_text.main_text(page) == "A & B\n\none two bold\n\nthree"
    assert html_text.main_text("") == "" and html_text.main_text("a < b <p>c") == "a < b\n\nc"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<body class="single has-sidebar"><article><p>story</article>', "story"),
        ('<article class="post comments-open"><p>story</article>', "story"),
        ("<body><form action=x><h1>title</h1><p>the story</p><input name=state></form>", "title\n\nthe story"),
        ("<p>the long story goes on</p><form><p>your name</p></form>", "the long story goes on"),
        ('<div style="overflow:hidden"><p>story</p></div>', "story"),
        ('<p>see <a href="/hidden/gem">the gem</a></p>', "see the gem"),
        ("<main><h1>title</h1><p>a story that is long</p></main><article>teaser</article>", "title\n\na story that is long"),
        ('<p>seen</p><p hidden>not seen</p><p style="display: none">nor this</p><p aria-hidden="true">nor that</p>', "seen"),
        ('<p>story</p><div class="site-footer">imprint</div><div id=cookie-banner>ok?</div>', "story"),
    ],
)
def test_page_layouts(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("heading", ["<h1>My Site</h1>", ""])
def test_site_template_goes_without_headings_of_their_own(spark, heading):
    rows = [(i, f"http://h.example/{i % 20}", f"{heading}<div>Follow us everywhere</div><p>text {i % 20}</p>", "old") for i in range(21)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(i, f"text {i % 20}") for i in range(21)]
    assert html_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_site_template_goes(spark):
    rows = [(i, f"http://h.example/{i}", f"<h1>title {i}</h1><div>Follow us</div><p>text {i}</p>") for i in range(8)] + [(9, None, None), (10, "http://o.example", "<div>Follow us</div>")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3] == "title 3\n\ntext 3" and found[9] == "" and found[10] == "Follow us"


def test_licenses_are_found_by_alignment():
    scanner = license_scan.LicenseScanner(license_scan.NOTICES, license_scan.MIN_COVERAGE)
    text = "Words before. Licensed under the Apache License, Version 2.0. More words here. Released under the MIT License. Released under the MIT License."
    assert [name for name, *_ in scanner.licenses(text)] == ["Apache-2.0", "MIT", "MIT"]
    changed = license_scan.NOTICES[2][1].replace("hereby ", "").replace("Software", "Program", 1)
    assert [name for name, *_ in scanner.licenses(f"x y {changed} z")] == ["MIT"]
    assert scanner.licenses("the license of the software is unknown") == [] == scanner.licenses("")


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Tool calls and results made up for the test.
    call = lambda i, name, arguments, uses=None: (i, name, arguments, uses)
    rows = [
        ("c", 1, None, [call("b", "f", '{"n": 2, "s":"x"}', "a"), call("a", "f", '{"s": "y", "n": 1.50}')], None),
        ("c", 2, '{"z":1, "y":2}', None, "a"), ("c", 3, "plain", None, "b"), ("c", 4, "x", None, "lost"),
        ("d", 1, None, [call("p", "f", "[1]", "q"), call("q", "g", "{}", "p"), call("r", None, None, "gone")], None), (None, 1, "x", None, "a"),
    ]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, text string, tool_calls array<struct<id:string,name:string,arguments:string,uses:string>>, tool_call_id string")
    parameters = spark.createDataFrame([("f", "n", "integer", False), ("f", "s", "string", True)], "tool string, parameter string, type string, required boolean")
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(messages, parameters).collect()}
    assert found["c", "a"].record == '{"arguments":{"n":1.5,"s":"y"},"id":"a","name":"f","result":{"y":2,"z":1}}'
    assert (found["c", "a"].level, found["c", "b"].level, found["d", "p"].level, found["d", "r"].level) == (0, 1, None, 0)
    assert (found["c", "a"].errors, found["c", "b"].errors) == (["wrong type of n"], [])
    assert json.loads(found["c", "b"].record)["result"] == "plain"
    assert found["c", "lost"].errors == ["no call"]
    assert found["d", "p"].errors == ["arguments are no JSON object", "no result", "circular use"]
    assert found["d", "q"].errors == ["unknown tool", "no result", "circular use"]
