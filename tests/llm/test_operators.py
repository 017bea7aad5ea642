"""The text operators against direct versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from entityflow.llm import (
    exact_dedup,
    html_text,
    jaccard_join,
    language_id,
    licenses,
    lm_scoring,
    mixing,
    packing,
    quality_ranker,
    quality_rules,
)
from entityflow.llm.components import connected_components
from entityflow.llm.shingles import shingle_sets
from entityflow.llm.tokens import encoder

SCHEMA = "doc_id long, text string, lang string, source string, key string, block int"
WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, repeats, and odd ones."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeiorst", k=draw.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(6, 120))) + ".\n" + " ".join(draw.choices(words, k=9)) for _ in range(60)]
    base = draw.choices(words, k=80)
    for _ in range(25):
        near = list(base)
        near[draw.randrange(80)] = "changed" + draw.choice(words)
        texts.append(" ".join(near))
    texts += texts[:10] + [texts[0].upper(), "same line here\n" * 6, "a b c d e f g " * 5, "a b c", "A  b\tc", "one", "ÉÀ ΣΑΣ x\x00y ½"]
    return texts + [None, "", " \n\t", "!!! ### 123", "long " * 30_000, " ", None]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 9 else None, "k", i) for i, t in enumerate(_texts())]
    rows += [rows[5], rows[5], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _shingles(text: str | None) -> set:
    words = WORDS.findall((text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_similar_groups_match_all_pairs(documents):
    rows = [r for r in documents.collect() if r["doc_id"] is not None]
    sets = {r["doc_id"]: _shingles(r["text"]) for r in rows}
    lowest = {i: i for i in sets}
    for _ in range(5):
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = jaccard_join.similar_groups(documents).collect()
    assert len(found) == documents.count()
    for r in found:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), lowest[r["doc_id"]])
    kept = jaccard_join.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(lowest.values()))


def test_sets_are_matched_on_a_share_of_the_keys_at_a_time(documents, monkeypatch):
    promising, shares = jaccard_join._promising, []

    def counted(lists, group, percent):
        if group == "set_id":
            shares.append({r["key"] for r in lists.select("key").collect()})
        return promising(lists, group, percent)

    monkeypatch.setattr(jaccard_join, "_promising", counted)
    jaccard_join.similar_groups(documents)
    every = set().union(*shares)
    assert len(every) == sum(map(len, shares)) > 1000
    assert max(map(len, shares)) < 0.4 * len(every)


def test_sets_that_share_many_keys_are_listed_together_once(documents, monkeypatch):
    shared_lists, members = jaccard_join.shared_lists, {}

    def kept(*given):
        lists = shared_lists(*given)
        for r in lists.collect():
            members.setdefault(r["key"], set()).add(r["set_id"])
        return lists

    monkeypatch.setattr(jaccard_join, "shared_lists", kept)
    jaccard_join.similar_groups(documents)
    assert max(map(len, members.values())) > 10
    assert len({frozenset(x) for x in members.values()}) == len(members)


@pytest.mark.parametrize("n", range(7))
def test_shingles_of_a_single_short_text(n):
    text = " ".join("abcdefg"[:n])
    [(row, found)] = shingle_sets(pa.array([text]))
    assert (row, len(found)) == (0, len(_shingles(text)))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups(documents, keep):
    rows = documents.collect()
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    found = exact_dedup.exact_groups(documents, keep).collect()
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_hash[r["text_sha256"]]
        known = [i for i in ids if i is not None]
        best = (min if keep == "smallest" else max)(known) if known else None
        assert (r["keep_id"], r["group_size"]) == (best, len(ids))
    left = exact_dedup.drop_exact_copies(documents, keep)
    assert left.columns == documents.columns and Counter(r["text"] or "" for r in left.collect()) == Counter(groups.keys())


def test_text_statistics(documents):
    found = {r["doc_id"]: r for r in quality_rules.apply_rules(documents).collect()}
    for r in documents.collect():
        text = r["text"] or ""
        words = [w.decode() for w in WORDS.findall(text.encode())]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORDS.search(x.encode())]
        got = found[r["doc_id"]]
        assert [got[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        ]
        assert got["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_common_lines_empty_a_document_but_copies_do_not(spark):
    body = lambda i: " ".join("".join(random.Random(100 * i + k).choices("abcdefghij", k=8)) for k in range(40))
    banner = "please accept all our cookies before you read any more of this page today"
    rows = [(i, f"{banner}\n{body(i)}", "h") for i in range(50)]
    rows += [(100 + i, f"{body(99)}\n{body(98)}\n{body(97)}", "h") for i in range(50)] + [(200, banner, "h")]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert [r["doc_id"] for r in found.where("not kept").collect()] == [200]


def _line(seed: object, words: int = 12) -> str:
    draw = random.Random(str(seed))
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))


def test_lines_of_a_template_are_common_but_those_of_near_copies_are_not(spark):
    template = [_line(("template", k)) for k in range(6)]
    rows = [(i, "\n".join([*template[:3], _line(i, 6), *template[3:]]), "pages") for i in range(60)]
    article = [_line(("article", k)) for k in range(7)]
    for i in range(60):
        words = [x.split() for x in article]
        words[i % 7][i % 12] = f"edited{_line(i, 1)}"
        rows.append((100 + i, "\n".join(map(" ".join, words)), "copies"))
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: (r["kept"], r["n_common_words"]) for r in found} == {i: (False, 72) if i < 100 else (True, 0) for i, _, _ in rows}


def test_copies_of_one_page_do_not_hide_the_template_of_others(spark):
    """100 pages of one template, one of which has 1,000 exact copies and another 400 near ones."""
    template = [_line(("template", k)) for k in range(6)]
    page = lambda i: [*template[:3], _line(i, 9), _line(("more", i), 9), *template[3:]]
    rows = [(i, "\n".join(page(i)), "h") for i in range(100)] + [(1000 + i, "\n".join(page(0)), "h") for i in range(1000)]
    for i in range(400):
        lines = [x.split() for x in page(1)]
        lines[i % 8][i % 9] = f"edited{_line(i, 1)}"
        rows.append((5000 + i, "\n".join(map(" ".join, lines)), "h"))
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["n_common_words"] for r in found if r["doc_id"] < 5000} == {72} and all(r["kept"] for r in found)


def test_common_lines_are_removed_from_kept_documents(spark):
    top, end = _line("top"), _line("end")
    rows = [(i, f"{top}\n\n{_line(i)}\n 12 \n{end}, {i}", "h", i) for i in range(40)] + [(50, f"{top}\n{_line(50)}", None, 0), (51, None, "h", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, other int")
    kept = quality_rules.keep_good_documents(documents)
    assert kept.columns == documents.columns
    assert {tuple(r) for r in kept.collect()} == {(i, f"\n{_line(i)}", "h", i) for i in range(40)} | {rows[40]}


def test_kept_documents_with_repeated_ids_and_clashing_names(spark):
    good, bad = _line("good"), "too short"
    rows = [(1, good, "h", 1, None), (1, good, "h", 1, None), (1, bad, "h", 2, "x"), (None, good, None, 3, ""), (None, bad, None, 4, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, key int, kept string").withColumn("common", F.lit(0))
    kept = quality_rules.keep_good_documents(documents.withColumn("document", F.col("key")))
    assert sorted(r["key"] for r in kept.collect()) == [1, 1, 3]


def test_mix_meets_its_limits(documents):
    shares = [0.7, 0.2, 0.1]
    exponent = mixing.find_exponent(shares, 2.0)
    assert mixing.repeats(shares, mixing.tempered(shares, exponent)) == pytest.approx(2, abs=1e-6)
    target = 0.9
    exponent = mixing.find_exponent(shares, None, target)
    assert mixing.entropy(mixing.tempered(shares, exponent)) == pytest.approx(target, abs=1e-6)
    uses = mixing.mix_sources(documents)
    assert uses.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()
    assert mixing.mixed_documents(documents).columns == documents.columns
    longest = documents.agg(F.max(F.length("text"))).first()[0]
    for r in uses.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.first("token_budget").alias("budget")).collect():
        assert r["budget"] - 1 <= r["n"] <= r["budget"] + longest


def test_entropy_below_that_of_the_sources():
    shares = [0.7, 0.2, 0.1]
    natural = mixing.entropy(shares)
    exponent = mixing.find_exponent(shares, None, 0.5)
    assert natural > 0.5 and exponent > 1
    assert mixing.entropy(mixing.tempered(shares, exponent)) == pytest.approx(0.5, abs=1e-6)
    with pytest.raises(ValueError, match="repeats a source"):
        mixing.find_exponent(shares, 2.0, 0.3)
    with pytest.raises(ValueError, match="the lowest is"):
        mixing.find_exponent([0.5, 0.5], None, 0.5)
    assert mixing.find_exponent([1.0], 2.0, 0.5) == 0


def test_packing_is_a_round_trip(documents, tokenizer):
    words = encoder(tokenizer).whole
    wanted = Counter(tuple(words.encode(r["text"] or "", add_special_tokens=False).ids) + (2,) for r in documents.collect())
    rows = packing.pack_documents(documents, tokenizer).collect()
    parts, places = {}, {}
    for r in rows:
        assert r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        parts.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], tuple(r["ids"])))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(len(ids) * n for ids, n in wanted.items()) == sum(r["length"] for r in rows)
    whole = {sum((ids for _, ids in sorted(set(p))), ()) for p in parts.values()}
    assert whole == set(wanted)
    for place in places.values():
        place.sort()
        assert [o for o, _ in place] == [sum(n for _, n in place[:i]) for i in range(len(place))]
        assert sum(n for _, n in place) <= packing.SEQUENCE_TOKENS


def test_token_ids_meet_their_places_a_share_at_a_time(documents, tokenizer, monkeypatch):
    land, shares = packing.land, []

    def counted(rows, name):
        landed = land(rows, name)
        shares.append(landed.count())
        return landed

    monkeypatch.setattr(packing, "land", counted)
    pieces = packing.pack_documents(documents, tokenizer).count()
    assert sum(shares) == pieces and max(shares) < 0.5 * pieces


def test_repeated_documents_stay_neighbours_while_they_are_placed(spark, tokenizer, monkeypatch):
    land, order = packing.land, []

    def seen(rows, name):
        landed = land(rows, name)
        order.extend(r["doc_id"] for r in landed.select("doc_id").collect())
        return landed

    monkeypatch.setattr(packing, "land", seen)
    # Made-up texts of one piece, each three times in a row as in a mix.
    mix = spark.range(300).selectExpr("id as doc_id", "concat('text ', id * 7919) as text", "explode(sequence(1, 3)) as use")
    packing.pack_documents(mix, tokenizer)
    assert Counter(order) == {i: 3 for i in range(300)}
    bundles = spark.sparkContext.defaultParallelism + 900 // packing.BUNDLED_PIECES
    assert sum(1 for _ in itertools.groupby(order)) <= 300 + bundles


def test_column_generation_beats_the_greedy_start():
    demand = {44: 300, 40: 200, 33: 400, 30: 500, 20: 300, 12: 700}
    plan = packing.plan_patterns(demand, 100)
    used = Counter()
    for pattern, times in plan:
        assert sum(c * n for c, n in pattern.items()) <= 100
        used.update({c: n * times for c, n in pattern.items()})
    assert used == demand
    assert sum(n for _, n in plan) <= 1.02 * sum(c * n for c, n in demand.items()) / 100 + len(demand)


def test_many_length_classes_are_planned_beside_a_session(spark):
    demand = {packing.length_class(n): n % 7 + 1 for n in range(8, 4096, 8)}
    plan = packing.plan_patterns(demand, packing.SEQUENCE_TOKENS)
    used = Counter()
    for pattern, times in plan:
        used.update({c: n * times for c, n in pattern.items()})
    assert used == demand and len(demand) > 480
    assert sum(n for _, n in plan) <= 1.02 * sum(c * n for c, n in demand.items()) / packing.SEQUENCE_TOKENS + 1


def test_encoder_gives_the_tokenizers_ids(documents, tokenizer):
    texts = [r["text"] for r in documents.collect()] + ["It's  DON'T　we'll <|endoftext|> İ é"]
    plain = Tokenizer.from_file(tokenizer)
    for text, ids in zip(texts, encoder(tokenizer).encode(pa.array(texts)), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_language_model_difference(spark, tokenizer):
    rows = [(i, "red green blue " * 20 if i % 2 else "seven eight nine " * 20) for i in range(20)] + [(90, None), (91, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm_scoring.cross_entropy_difference(documents, documents.where("doc_id % 2 = 1 and doc_id < 10"), tokenizer)
    scores = {r["doc_id"]: r["difference"] for r in found.collect()}
    assert len(scores) == len(rows) and max(scores[i] for i in range(1, 20, 2)) < min(scores[i] for i in range(0, 20, 2))


def test_unseen_words_fall_back_to_letters():
    model = language_id.train([("the thing there then the", "en"), ("der die das und der die", "de"), ("und das", "de")])
    found = language_id.identify(["the", "thinges", "dasund", None, "12 !?", "", "²"], model)
    assert [x for x, _ in found] == ["en", "en", "de", "und", "und", "und", "und"]
    assert language_id.identify(["km²"], model)[0][0] in ("de", "en")
    assert all(0 <= score <= 1 for _, score in found)


def test_ranker_on_held_out_rows(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    good = [" ".join(word() for _ in range(50)) + "." for _ in range(200)]
    rows = [(i, t if i % 3 else t.upper() + "!!", int(i % 3 > 0)) for i, t in enumerate(good)] + [(900, None, None), (901, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranked = quality_ranker.rank(documents, quality_ranker.fit(documents, documents.where("doc_id < 100"))).collect()
    assert all(0 <= r["quality_score"] <= 1 for r in ranked)
    assert {r["quality_score"] for r in ranked if not (r["text"] or "").strip()} == {0.0}
    assert all((r["quality_score"] >= 0.7) == bool(r["quality"]) for r in ranked if 100 <= r["doc_id"] < 900)


def test_ranker_learns_from_every_label(spark):
    # Far more good documents than bad ones; as many as there are bad ones must score below the threshold.
    text = F.concat_ws(" ", F.expr("repeat('word ', int(id % 97))"), F.sha1(F.col("id").cast("string")), F.col("id"))
    rows = spark.range(13_000).select(F.col("id").alias("doc_id"), text.alias("text"), (F.col("id") % 11 > 0).cast("int").alias("quality"))
    ranked = quality_ranker.rank(rows, quality_ranker.fit(rows, rows))
    assert ranked.where(F.col("quality_score") < quality_ranker.THRESHOLD).count() == rows.where("quality = 0").count()


def test_minimum_cut_against_all_labellings():
    draw = random.Random(2)
    for _ in range(300):
        n = draw.randint(1, 7)
        margins = [draw.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): draw.uniform(0, 1.5) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5}
        cost = lambda x: -sum(m for m, c in zip(margins, x, strict=True) if c) + sum(w for (a, b), w in edges.items() if x[a] != x[b])
        best = min(cost(x) for x in itertools.product([False, True], repeat=n))
        assert cost(html_text.minimum_cut(margins, edges)) == pytest.approx(best)


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Head &amp; tail</h1><p>One <b>bold</b>
    word.<p>Two<br>lines.<script>var a="</p>";</script><form>Mail <input></form></article>
    <div id="comments"><p>First! A reader wrote this, at some length.</p></div><aside>More</aside><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "Head & tail\nOne bold word.\nTwo lines."
    assert html_text.main_text(None) == html_text.main_text("") == ""


@pytest.mark.parametrize(
    "page",
    [
        "<html class='main-menu-pinned'><body><p>{0}</p></body></html>",
        "<div class='content-sidebar-wrap'><main><h1>Head</h1><p>{0}</p></main></div>",
        "<main><div class='no-sidebar'><article><p>{0}</p></article></div></main>",
        "<div class='has-sidebar'><article><p>{0}</p></article><div class='related'><article>Read this too</article></div></div>",
        "<div id='search-page'><p>{0}</p><p>{0}</p><p>{0}</p></div>",
    ],
)
def test_names_of_outer_elements_do_not_lose_the_article(page):
    text = "The river rose all night, and by morning the lower road, the mill and both bridges were under water. " * 5
    found = html_text.main_text(page.format(text))
    assert text.strip() in found and "Read this" not in found


_COMMENT = "I was there that night, and it was much worse than you write, with water up to the first floor."


@pytest.mark.parametrize(
    "page",
    [
        "<div><h1>Flood</h1><p>{post}</p></div><div id='comments'>{comments}</div>",
        "<article><p>{post}</p></article><div id='comments'>{articles}</div>",
        "<body class='has-comments'><div class='page comments-open'><p>{post}</p><ol class='comments'>{comments}</ol></div></body>",
        "<form id='aspnetForm' action='/'><nav>Home</nav><div class='sidebar'>Top stories of today</div><div><p>{post}</p></div></form>",
        "<form><main><p>{post}</p></main></form><form><p>Subscribe to our letter, it comes every week, and it is free.</p></form>",
        """<article><p data-t=it's><a href="x"">{post}</a></p data-u=">"></article>""",
    ],
)
def test_readers_comments_forms_and_stray_quotes(page):
    """Made-up pages: a short post under which readers wrote more than its author did, and forms around whole pages."""
    post = "The river rose all night, and by morning the lower road was under water, as were both bridges."
    comments = "".join(f"<p>{_COMMENT} {i}</p>" for i in range(12))
    articles = "".join(f"<article><p>{_COMMENT} {i}</p></article>" for i in range(12))
    found = html_text.main_text(page.format(post=post, comments=comments, articles=articles))
    assert found.removeprefix("Flood\n") == post


def test_silent_elements_end_where_they_should():
    page = """<article><p>The area <math><mi>a</mi><mo>=</mo><msup><mi>r</mi><mn>2</mn></msup></math> is <svg/>small.</p>
    <datalist><option value=a><option value=b></datalist><p>More <svg><title>x</title><path d="M0"/><text>no</text></svg>text.</p>
    <select><option>1<option>2</select><script src="x"/><p>Then <button><div>Press</div></button>the <title-word>end</title-word>.</p></article>"""
    assert html_text.main_text(page) == "The area a=r2 is small.\nMore text.\nThen the\nend\n."


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (3, "a/x.py", "plain text"),
        (4, "a/b/c/y.py", None),
        (5, "a/b/z.py", "Licensed under the Apache License, Version 2.0.\ncode"),
        (6, None, "text"),
    ]
    found = licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r["doc_id"]: (r["licence"], r["found_in"]) for r in found.collect()} == {
        1: ("MIT", "notice"), 2: ("GPL-3.0", "notice"), 3: ("MIT", "directory"),
        4: ("GPL-3.0", "directory"), 5: ("Apache-2.0", "notice"), 6: ("MIT", "directory"),
    }


def test_licences_of_a_family_are_told_apart(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = {
        "GPL-2.0": gnu.format("General", 2), "GPL-3.0": gnu.format("General", 3), "LGPL-2.1": gnu.format("Lesser General", 2.1),
        "AGPL-3.0": gnu.format("Affero General", 3), "CC-BY-SA-4.0": "This work is licensed under CC BY-SA 4.0.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.", "ISC": "Licensed under the ISC License.",
        "Unlicense": "This is free and unencumbered software released into the public domain.", "MIT": "Released under the MIT License.",
    }
    rows = [(name, f"{name}/x.py", text) for name, text in notices.items()]
    found = licenses.scan_licences(spark.createDataFrame(rows, "doc_id string, path string, text string"))
    assert {r["doc_id"]: r["licence"] for r in found.collect()} == {name: name for name in notices}


def test_licence_tags(spark):
    tags = {
        "MIT": "MIT", "Apache-2.0": "Apache-2.0", "GPL-2.0-or-later": "GPL-2.0", "LGPL-2.1-only": "LGPL-2.1", "BSD-2-Clause": "BSD-2-Clause",
        "BSD-3-Clause": "BSD-3-Clause", "CC-BY-SA-4.0": "CC-BY-SA-4.0", "Zlib": None, "": None,
    }
    files = [(i, f"src{i}/a.c", f"/* SPDX-License-Identifier: {tag} */\nint x;") for i, tag in enumerate(tags)]
    found = licenses.scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string"))
    assert {r["doc_id"]: r["licence"] for r in found.collect()} == dict(enumerate(tags.values()))


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA + ", path string, html string, quality int")
    results = [
        jaccard_join.similar_groups(none), exact_dedup.exact_groups(none), quality_rules.apply_rules(none), mixing.mix_sources(none),
        packing.pack_documents(none, tokenizer), lm_scoring.cross_entropy_difference(none, none, tokenizer), licenses.scan_licences(none),
        language_id.predict(none, language_id.fit(none)), quality_ranker.rank(none, quality_ranker.fit(none, none)),
        html_text.extract(none, html_text.fit(none)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
