"""The filter audit against a direct count for every order, on made-up texts."""

from __future__ import annotations

import itertools
import random
import re

from entityflow.llm.filter_audit import FILTERS, audit_filters, text_counts

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def made_up_rows():
    draw = random.Random(4)
    words = ["one", "two", "Größe", "ABC", "x" * 40 + "a", "x" * 40 + "b", "x" * 16, "x" * 24, "12345678", "123456789", "日本"]
    words += [f"w{i}" for i in range(200)]
    texts = [draw.choice([" ", "\n"]).join(draw.choices(words, k=draw.choice([3, 90, 110, 150]))) for _ in range(40)]
    texts += [" ".join(f"v{i}" for i in range(100 + k)) + " #" * k for k in range(3)]
    texts += [None, "", " ", "\t\n", "$", "A" * 30_000, "same " * 30_000, "A\x00b\x00", "€uro 𝄞 É"] + texts[:12] * 2
    return [(i * 7 % 101, t, [None, "", "en", "fr"][i % 4], "extra") for i, t in enumerate(texts)]


def facts(text):
    words = WORDS.findall((text or "").encode())
    return len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall(r"[#$%&*|]", text or ""))


def test_counts_match_regular_expressions(spark):
    rows = made_up_rows()
    texts = {i: t for i, t, _, _ in rows}
    counted = text_counts(spark.createDataFrame(rows, "doc_id long, text string, n_words string, _0 string").repartition(3))
    found = {r["doc_id"]: tuple(r)[1:6] for r in counted.collect()}
    assert found == {i: facts(t) for i, t in texts.items()}


def test_audit_matches_every_order_applied(spark):
    rows = made_up_rows()
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i, *_ in rows[::2]] + [(rows[0][0], 1, None), (999, 1, 1), (None, 1, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string").repartition(4)
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    audit = audit_filters(text_counts(documents, keep=("doc_id", "lang")), marked)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit.collect()}

    failed = []
    for i, text, lang, _ in rows:
        n_words, n_distinct, n_capitals, n_chars, n_symbols = facts(text)
        smaller = any(j < i and (t or "") == (text or "") for j, t, _, _ in rows)
        rules = (n_words < 100, n_distinct * 100 < 80 * n_words, n_capitals * 100 > 10 * n_chars, n_symbols > 0, smaller)
        good, toxic = (any(j == i and row[k] == 1 for j, *row in labels) for k in (0, 1))
        failed.append((lang or "", {f for f, fails in zip(FILTERS, rules, strict=True) if fails}, good, toxic))
    wanted, removals = {}, {}
    for part in ("", "en", "fr"):
        for order in itertools.permutations(FILTERS):
            left = [f for f in failed if f[0] == part]
            for step, letter in enumerate(order, 1):
                removed = [f for f in left if letter in f[1]]
                fails = [f for f in failed if f[0] == part and letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                alone = sum(f[1] == {letter} for f in fails)
                lost = (sum(f[2] for f in removed), sum(f[3] for f in removed))
                wanted[part, "".join(order), step] = (len(left), len(removed), len(fails) - len(removed), alone, *lost)
                removals[part, letter] = removals.get((part, letter), 0) + len(removed)
    assert found == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in wanted.items()}


def test_audit_of_nothing(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(text_counts(documents, keep=("doc_id", "lang")), labels).count() == 0
