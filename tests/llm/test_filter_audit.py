"""The filter audit against brute force over all orders, on documents made up for the test."""

import random
import re
from itertools import permutations

import numpy as np

from lyricguard.llm.filter_audit import failed_sets, filter_steps, measure

DOCS = "doc_id long, text string, source string, part string, n long"


def made_up_texts(n):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["ka", "É", "lo", "Mi", "tu", "$", "日本"]) for _ in range(rng.choice([1, 2, 3, 12])))
    texts = [rng.choice([" ", "\n", "\x0b ", "\x1c"]).join(word() for _ in range(rng.choice([0, 1, 30, 250, 400]))) for _ in range(n)]
    texts += ["ka lo " * 300, "plain words " * 300, "x" * 70000, " ", "", None, "a b", " a", "a ", *texts[:5], texts[0]]
    return texts


def features(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)), len(text)


def test_measures_of_texts_side_by_side():
    texts = [text or "" for text in made_up_texts(60)]
    data = [text.encode() for text in texts]
    found = measure(np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data]))
    assert [tuple(row) for row in found.tolist()] == [features(text) for text in texts]


def test_long_words_that_differ_in_the_middle_only():
    text = " ".join(["abcdefgh" + middle + "abcdefgh" for middle in ("xy", "yx", "xy", "zz")])
    assert measure(np.frombuffer(text.encode(), np.uint8), np.array([len(text)]))[0, :2].tolist() == [4, 3]


def test_all_orders(spark):
    rng = random.Random(3)
    docs = [(i, text, rng.choice(["a", "b", "", None]), "other", 0) for i, text in enumerate(made_up_texts(60))]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs), 2)] + [(5000, 1, 1)]
    frame = spark.createDataFrame(docs, DOCS).repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_steps(failed_sets(frame, marks)).collect()}

    first, failing, good, toxic = {}, {}, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    for i, text, *_ in docs:
        text = text or ""
        words, distinct, capitals, symbols, points = features(text)
        failing[i] = {
            name
            for name, fails in zip(
                "ABCDE",
                (words < 200, 100 * distinct < 50 * words, 100 * capitals > 2 * points, symbols > 0, text in first),
            )
            if fails
        }
        first.setdefault(text, i)
    want, removals = {}, {}
    for part in ("a", "b", ""):
        members = [i for i, _, source, *_ in docs if (source or "") == part]
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                fails = {i for i in members if name in failing[i]}
                removed = left & fails
                left -= removed
                removals[part, name] = removals.get((part, name), 0) + len(removed)
                alone = sum(failing[i] == {name} for i in members)
                want[part, "".join(order), step] = (
                    len(left), len(removed), len(fails - removed), alone, len(removed & good), len(removed & toxic),
                )
    assert got == {key: (*row, removals[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_no_documents(spark):
    sets = failed_sets(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_steps(sets).count() == 0
