"""The corpus operators against brute force, on small made-up tables with odd rows."""

import base64
import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lyricguard.llm.common import Scratch
from lyricguard.llm.decontamination import drop_leaking, find_leaks
from lyricguard.llm.language_model import score_texts
from lyricguard.llm.line_templates import drop_recurring_lines, recurring_lines
from lyricguard.llm.packing import WordEncoder, pack_documents
from lyricguard.llm.quality import fit, score_quality
from lyricguard.llm.repeated_passages import MULTIPLIER, _mix, anchors, repeated_spans
from lyricguard.llm.suffix_arrays import suffix_array
from lyricguard.llm.token_counts import build_automaton, count_pieces
from lyricguard.llm.vector_search import top_k
from lyricguard.llm.warc import read_archive, write_archive

DOCS = "doc_id long, text string, part string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def texts(n, seed=1):
    """Made-up texts with copies, shared passages and odd values."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "tu", "é", "Re"]) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(30))
    made = []
    for i in range(n):
        words = [word() for _ in range(rng.choice([1, 3, 40, 160]))]
        if made and i % 4 == 0:
            words = (rng.choice(made) or "").split()
            if words and i % 8 == 0:
                words[rng.randrange(len(words))] = "edited"
        made.append(" ".join(words) + (" " + passage if i % 5 == 0 else ""))
    return [*made, None, "", " \n\t", made[0], "x" * 5000]


def frame(spark, values):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(values)], DOCS).repartition(3)


class WatchedScratch(Scratch):
    """Keeps the row count and the plan of each stored table."""

    def __init__(self):
        super().__init__()
        self.rows, self.plans = {}, {}

    def stored(self, df, name):
        table = super().stored(df, name)
        self.rows[name] = table.count()
        self.plans[name] = df._jdf.queryExecution().toString()
        return table


def test_pieces_are_the_greedy_longest_matches():
    rng = random.Random(3)
    vocabulary = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(40)}
    automaton = build_automaton(vocabulary)
    for _ in range(2000):
        word, at, pieces = bytes(rng.choices(b"abcd", k=rng.randint(0, 12))), 0, 0
        while at < len(word):
            at = max((end for end in range(at + 1, len(word) + 1) if word[at:end] in vocabulary), default=at + 1)
            pieces += 1
        assert automaton.count(word) == pieces


def test_piece_counts_per_row(spark):
    rows = count_pieces(frame(spark, [None, "", "ab b"]), [b" a", b"b"]).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 0), (1, 0, 0, 0), (2, 4, 2, 4)]


def test_ids_equal_the_tokenizers():
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    encoder = WordEncoder(RANKS)
    odd = ["", " ", "a  b", " a", "a ", "a\n b", "a \nb", "it's  1234 <|endoftext|>", "one <|endoftext|> two<|endoftext|>", "　x \x1c y", "é ü\r\n\r\nz"]
    for text in [*odd, *(t or "" for t in texts(30))]:
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_each_id_lies_in_one_piece(spark):
    rows = pack_documents(frame(spark, texts(60)), RANKS, capacity=256).collect()
    for key, begin, total in (("doc_id", "start", "doc_tokens"), ("sequence_id", "offset", "sequence_tokens")):
        ends = {}
        for r in sorted(rows, key=lambda r: (r[key], r[begin])):
            assert r[begin] == ends.get(r[key], 0)
            ends[r[key]] = r[begin] + r.length
        assert all(ends[r[key]] == r[total] for r in rows)
    assert max(r.sequence_tokens for r in rows) <= 256


def test_archive_round_trip(spark, tmp_path):
    inner = "a\r\n\r\nWARC/1.0\r\nb\r\n"
    pages = [(1, "http://a b", "same"), (2, None, "same"), (3, "u", None), (4, "u", "é" * 900), (5, "u", inner)]
    # Payloads that end or start with a part of what separates records, also where a chunk ends.
    edges = ["a\r\n\r\nWARC/1.0", "WARC/1.0\r\nb", "a\r\n\r\nWARC/1.0\r\n", "\r\n\r\n", "a\r\n", "\r\n\r\nWARC/", "1.0\r\n"]
    edges += ["x" * (700 - k) + "\r\n\r\nWARC/1.0\r\nb" for k in range(16)]
    pages += [(10 + i, "u", html) for i, html in enumerate(edges)]
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path, chunk_bytes=700)
    found = {}
    for r in sorted(read_archive(spark, path).collect(), key=lambda r: (r.page_id, r.chunk)):
        found.setdefault(r.page_id, []).append(r)
    assert (found[2][0].record_type, found[2][0].refers_to) == ("revisit", 1)
    for page, _, html in pages:
        payload = (html or "").encode()
        last = found[page][-1]
        assert last.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert last.payload_bytes == len(payload) and last.last
        assert page == 2 or b"".join(r.data for r in found[page]) == payload


def test_tokens_that_few_lines_have_are_not_grouped_by_line(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with WatchedScratch() as scratch:
            docs = frame(spark, [f"the same line in text number {i}\nword{i} of its own" for i in range(12)])
            assert len(recurring_lines(docs, scratch).collect()) == 11
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in scratch.plans["token-sets"] and "SortMergeJoin" not in scratch.plans["token-sets"]


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(5)
    for size, symbols in ((0, 2), (1, 2), (60, 1), (500, 2), (900, 40)):
        text = rng.integers(1, symbols + 1, size).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_array(text, size + 1).tolist() == sorted(range(size), key=lambda i: raw[i:])


def check_repeated_spans(spark, values):
    seen, expected = set(), []
    for text in values:
        raw = (text or "").encode()
        marked, own = np.zeros(len(raw), bool), set()
        for i in range(len(raw) - 49):
            marked[i : i + 50] |= raw[i : i + 50] in seen
            own.add(raw[i : i + 50])
        seen |= own
        expected.append(marked.tolist())
    for r in repeated_spans(frame(spark, values)).collect():
        marked = np.zeros(len(r.text), bool)
        for span in r.spans:
            marked[span.begin : span.end] = True
        assert marked.tolist() == expected[r.doc_id]


def test_repeated_spans_equal_brute_force(spark):
    check_repeated_spans(spark, texts(80))


def test_anchors_of_joined_documents_are_those_of_each():
    # Made-up documents, some too short and some of zero bytes only.
    rng = np.random.default_rng(4)
    documents = [rng.integers(0, 1 + 25 * (i % 3), rng.integers(0, 200)).astype(np.uint8) for i in range(60)]
    ends = np.cumsum([len(document) for document in documents])
    at, hashes, keys = anchors(np.concatenate(documents), 50, ends)
    alone = [anchors(document, 50) for document in documents]
    assert at.tolist() == [p + end - len(d) for (own, _, _), d, end in zip(alone, documents, ends) for p in own]
    assert hashes.tolist() == [h for _, own, _ in alone for h in own]
    assert keys.tolist() == [k for _, _, own in alone for k in own]


def test_only_searched_surroundings_are_stored_with_text(spark, monkeypatch):
    tables = {}

    def stored(scratch, df, name):
        tables[name] = df.localCheckpoint()
        return tables[name]

    monkeypatch.setattr(Scratch, "stored", stored)
    passage = "".join(map(chr, np.random.default_rng(5).integers(97, 123, 400)))
    check_repeated_spans(spark, [passage, passage, passage])
    parts = tables["marked-parts"]
    assert parts.count() > 0 and parts.where("part IS NOT NULL").isEmpty()


def test_unlike_passages_with_equal_hashes_stay(spark):
    # Made-up texts: the second's first 16 bytes are chosen so that the surroundings of an anchor hash alike.
    rng = np.random.default_rng(8)
    letters = lambda *shape: rng.integers(97, 123, shape).astype(np.uint8)
    while True:
        text = letters(84)
        at, _, keys = anchors(text, 50)
        if 34 in at:
            break
    start = np.array([84], np.uint64) * MULTIPLIER + np.uint64(34)
    old, new = text[:16].copy().view(np.uint64), letters(400_000, 8)
    second = _mix(start + old[:1]) + old[1:] - _mix(start + new.view(np.uint64).ravel())
    readable = (np.abs(second.view(np.uint8).reshape(-1, 8).astype(int) - 79) < 47).all(axis=1)
    for i in np.flatnonzero(readable):
        other = np.concatenate([new[i], second[i : i + 1].view(np.uint8), text[16:]])
        other_at, _, other_keys = anchors(other, 50)
        if 34 in other_at:
            break
    assert other_keys[other_at == 34] == keys[at == 34] and bytes(other) != bytes(text)
    check_repeated_spans(spark, [bytes(text).decode(), bytes(other).decode(), bytes(text).decode()])


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 8))
    vectors[50:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 5).collect()
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(v @ vectors[q]), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_leaks_are_found_and_clean_documents_stay(spark):
    rng = random.Random(4)
    item = " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(20))
    docs = frame(spark, [f"before {item.upper()} after", "clean text", None, "", item[:40]])
    items = spark.createDataFrame([(7, item), (8, None), (9, "quite other words here")], "item_id long, question string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(0, 7)]
    assert sorted(r.doc_id for r in drop_leaking(docs, items).collect()) == [1, 2, 3, 4]
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_recurring_lines_with_variable_fields_go(spark):
    names = "abcdefghijkl"
    lines = [f"{n * 5} wrote {n * 7}\nUser {n * 3} has logged in today at {i}:30" for i, n in enumerate(names)]
    rows = drop_recurring_lines(frame(spark, [*lines, None, ""])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [lines[0], *(line.split("\n")[0] for line in lines[1:]), None, ""]
    assert rows[0].part == "extra"


def test_unrelated_short_lines_and_rows_of_numbers_stay(spark):
    rng = random.Random(9)
    common = ["the", "of", "and", "to", "in", "is", "was", "it"]
    lines = [f"The {common[i % 8]} {''.join(rng.choices('abcdefgh', k=9))}." for i in range(160)]
    lines += [f"{i} {i * 7} {i * 13}" for i in range(30)]
    rows = drop_recurring_lines(frame(spark, lines)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == lines


def test_identical_lines_of_numbers_go(spark):
    names = "abcdefghijkl"
    rows = drop_recurring_lines(frame(spark, [f"{n * 5}\n555 010 020 030" for n in names])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["aaaaa\n555 010 020 030", *(n * 5 for n in names[1:])]


def test_long_text_without_spaces_is_parsed_in_time(spark):
    value = "漢" * 1_000_000
    assert [r.text for r in drop_recurring_lines(frame(spark, [value])).collect()] == [value]


def test_long_lines_go_from_the_second_document_on(spark):
    passage = " ".join(f"word{'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(55))
    values = [f"first\n{passage}", f"second\n{passage}", "a short line here\nthird", "a short line here\nfourth"]
    rows = drop_recurring_lines(frame(spark, values)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [values[0], "second", *values[2:]]


def test_language_model_learns_word_order(spark):
    docs = frame(spark, ["one two three four " * 20] * 30 + [None, "", "new words"])
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 30).collect()}
    assert rows[0].score > rows[0].base_score and rows[0].n_tokens == rows[0].n_known == 81
    assert (rows[30].n_tokens, rows[32].n_tokens, rows[32].n_known) == (1, 3, 1)
    assert all(r.train_tokens == 30 * 81 and r.score < 0 for r in rows.values())


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choices(["plain", "words", "in", "order"], k=30)) for _ in range(80)]
    bad = [text.upper().replace(" ", "!! ") for text in good]
    model = fit(good[:60] + bad[:60], [1] * 60 + [0] * 60)
    rows = score_quality(frame(spark, [*good[60:], *bad[60:], None]), model).orderBy("doc_id").collect()
    assert all(r.score > 0.5 for r in rows[:20]) and all(r.score < 0.5 for r in rows[20:40])
    assert 0 <= rows[40].score <= 1
