"""Removing passages that already occur in an earlier document.

Every string of ``length`` bytes has an anchor: its 16 bytes with the smallest
hash.  Equal strings have equal anchors, so only the surroundings of anchors
have to meet.  Hashes of the surroundings settle most of them: where an earlier
document has the same ones, all strings around the anchor are repeated.  The
first of each kind of surroundings are sent as text to the shard of their anchor,
and a suffix array of the shard shows which of their strings are shared.

Equal hashes are confirmed by a 128-bit digest of the bytes: surroundings that only
share their hashes go to the shard of their anchor as well.
"""

from __future__ import annotations

import hashlib
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.llm.common import Scratch, map_batches, stored, table, text_bytes
from lyricguard.llm.suffix_arrays import numbers_at_each_byte, shared_prefixes, suffix_array

ANCHOR = 16
#: Bytes of text that one suffix array covers, unless the surroundings of one anchor are more.
SHARD_BYTES = 4 << 20
#: Anchors are hashed to so many buckets for each shuffle partition.
BUCKETS_PER_PARTITION = 4
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: What is known of an anchor in a document: the first with its surroundings, repeated, or to be searched.
FIRST, COVERED, OPEN = 0, 1, 2
#: Bytes of text whose anchors are looked for together.
TEXT_AT_ONCE = 1 << 18
#: Bytes of text whose anchors are dealt to buckets together.
TEXT_PER_DEAL = 4 << 20
#: Surroundings that a task remembers to have sent.
REMEMBERED_PARTS = 1 << 16
#: Surroundings with both halves of their digest.  Only open ones are searched, so only these have a place and text.
PARTS = "anchor long, key long, digest long, digest_end long, doc_id long, text_key long, begin long, part binary"


def _scatter(values: np.ndarray) -> np.ndarray:
    values = values * MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _mix(values: np.ndarray) -> np.ndarray:
    """Slower than scattering, but a change of any bit reaches all others, so that a second change cannot undo it."""
    return _scatter(values ^ (values >> np.uint64(32))) * MULTIPLIER


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(
    text: np.ndarray, length: int, ends: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors of ``text`` (bytes), their hashes and hashes of their surroundings.

    The surroundings are all strings of ``length`` bytes that hold the anchor.
    With ``ends``, the text is that of several documents, each up to its end.
    """
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    ends = np.array([len(text)]) if ends is None else ends
    width = length - ANCHOR + 1
    eights = numbers_at_each_byte(text, "<u8").copy()
    hashes = _scatter(_scatter(eights[:-8]) + eights[8:])
    smallest = _sliding(np.minimum, hashes, width)
    # Strings that would reach into the next document.
    across = (ends[:-1, None] - np.arange(1, length)).ravel()
    smallest[across[(across >= 0) & (across < len(smallest))]] = 0
    around = np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(_sliding(np.maximum, around, width) == hashes)
    first, last = document_bounds(at, ends)
    inside = (at + ANCHOR <= last) & (last - first >= length)
    at, first, last = at[inside], first[inside], last[inside]
    begin, end = surroundings(at, first, last, length)
    keys = (end - begin).astype(np.uint64) * MULTIPLIER + (at - begin).astype(np.uint64)
    for read in range(0, 2 * length - ANCHOR, 8):
        keys = _mix(keys + eights[np.minimum(begin + read, end - 8)])
    return at, hashes[at], keys


def document_bounds(at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the document that holds each position."""
    document = np.searchsorted(ends, at, "right")
    return np.concatenate([[0], ends])[document], ends[document]


def surroundings(at: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(at - (length - ANCHOR), first), np.minimum(at + length, last)


def text_groups(texts: pa.Array, size: int = TEXT_AT_ONCE) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of about ``size`` bytes together, with the place of the first."""
    first, group, held = 0, [], 0
    for place, text in enumerate(texts):
        group.append(text.as_py())
        held += len(group[-1])
        if held >= size:
            yield first, group
            first, group, held = place + 1, [], 0
    if group:
        yield first, group


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one array of bytes, and where each of them ends."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))


def repeated_strings(text: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Starts in ``text`` whose ``length`` bytes also start where ``owner`` is smaller.

    ``text`` has bytes over 1 and separators of 1.
    """
    order = suffix_array(text, length)
    separators = np.append(np.flatnonzero(text == 1), len(text))
    whole = separators[np.searchsorted(separators, np.arange(len(text)))] - np.arange(len(text)) >= length
    order = order[(order < len(text))]
    order = order[whole[order]]
    if not len(order):
        return order
    group = np.flatnonzero(~shared_prefixes(text, order, length)[order])
    first = np.minimum.reduceat(owner[order], group)
    sizes = np.diff(np.append(group, len(order)))
    return order[owner[order] > np.repeat(first, sizes)]


def merged(begins: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Unions of overlapping or touching spans."""
    spans: list[tuple[int, int]] = []
    for i in np.argsort(begins, kind="stable"):
        begin, end = int(begins[i]), int(ends[i])
        if spans and begin <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((begin, end))
    return spans


def repeated_spans(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` (UTF-8 bytes) and ``spans``, pairs of begin and end, per row of ``docs``.

    The spans cover each byte that lies in a string of ``length`` bytes that
    also starts in a document with a smaller id.  Rows with the same id are one
    document; a null id comes after all others; null texts are empty.  Other
    columns are ignored.
    """
    last_id = (1 << 63) - 1
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(last_id)).alias("doc_id"), text_bytes(text_col).alias("text")
    )
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per bucket and part of a batch: the documents, how many anchors each has, the anchors and their surroundings."""
        for batch in batches:
            ids, found, held = batch.column(0).to_numpy(), [], 0
            for first, texts in text_groups(batch.column(1)):
                text, ends = joined(texts)
                at, hashes, keys = anchors(text, length, ends)
                found.append((ids[first + np.searchsorted(ends, at, "right")], hashes, keys))
                held += len(text)
                if held >= TEXT_PER_DEAL:
                    yield dealt(found)
                    found, held = [], 0
            if found:
                yield dealt(found)

    def dealt(found: list[tuple]) -> pa.RecordBatch:
        doc, anchor, key = map(np.concatenate, zip(*found))
        bucket = ((anchor >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        doc, bucket, anchor, key = doc[order], bucket[order], anchor[order], key[order]
        starts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
        rows = []
        for begin, end in zip(starts[:-1], starts[1:]):
            own = doc[begin:end]
            new = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            counts = np.diff(np.append(new, len(own))).astype(np.int32)
            arrays = own[new], counts, anchor[begin:end], key[begin:end]
            rows.append((int(bucket[begin]), *(array.tobytes() for array in arrays)))
        names = ["bucket", "docs", "counts", "anchors", "keys"]
        kinds = [pa.int64()] + [pa.binary()] * 4
        columns = zip(*rows) if rows else [[]] * 5
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors that lie in several documents.  Open ones are the first with their surroundings."""
        held = defaultdict(list)
        for batch in batches:
            for bucket, *parts in zip(*(column.to_pylist() for column in batch.columns)):
                held[bucket].append(parts)
        for bucket in list(held):
            parts = held.pop(bucket)
            doc = np.concatenate(
                [np.repeat(np.frombuffer(d, np.int64), np.frombuffer(n, np.int32)) for d, n, *_ in parts]
            )
            anchor, key = (np.concatenate([np.frombuffer(part[i], np.uint64) for part in parts]) for i in (2, 3))
            order = np.lexsort((doc, key, anchor))
            doc, anchor, key = doc[order], anchor[order], key[order]
            other = anchor[1:] != anchor[:-1]
            new = np.concatenate([[True], other | (key[1:] != key[:-1])])
            kind = np.cumsum(new) - 1
            first, last = doc[new][kind], doc[np.append(new[1:], True)][kind]
            begin = np.flatnonzero(np.concatenate([[True], other]))
            sizes = np.diff(np.append(begin, len(doc)))
            several = np.repeat(np.minimum.reduceat(doc, begin) != np.maximum.reduceat(doc, begin), sizes)
            kinds = np.repeat(np.add.reduceat(new.astype(np.int64), begin), sizes)
            covered, open_ = doc > first, (doc == first) & several & (kinds > 1)
            at = np.flatnonzero((first != last) | open_)
            # Once per document is enough.
            at = at[np.concatenate([[True], (kind[at][1:] != kind[at][:-1]) | (doc[at][1:] != doc[at][:-1])])[: len(at)]]
            state = np.where(covered, COVERED, np.where(open_, OPEN, FIRST))[at].astype(np.int32)
            columns = [doc[at], anchor[at].view(np.int64), key[at].view(np.int64), state]
            yield pa.record_batch([pa.array(column) for column in columns], names=["doc_id", "anchor", "key", "state"])

    def per_document(marks: DataFrame) -> DataFrame:
        return marks.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "key", "state")).alias("marks"))

    packed = map_batches(rows, find_anchors, "bucket long, docs binary, counts binary, anchors binary, keys binary")
    marks = map_batches(packed.repartition("bucket"), compare, "doc_id long, anchor long, key long, state int")
    marks = stored(per_document(marks), "anchor-marks")

    def matching(texts: list[bytes], marks: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each text, begins and ends of the surroundings of its marked anchors, with their anchor, key and state."""
        text, ends = joined(texts)
        at, hashes, keys = anchors(text, length, ends)
        first, last = document_bounds(at, ends)
        begin, end = surroundings(at, first, last, length)
        found = begin - first, end - first, hashes.view(np.int64), keys.view(np.int64)
        cuts = np.searchsorted(at, np.concatenate([[0], ends]))
        for marked, low, high in zip(marks, cuts[:-1], cuts[1:]):
            begin, end, anchor, key = (column[low:high] for column in found)
            states = {}
            if marked.is_valid and len(marked):
                known = [marked.values.field(i).to_pylist() for i in range(3)]
                states = dict(zip(zip(known[0], known[1]), known[2]))
            state = np.fromiter((states.get(pair, -1) for pair in zip(anchor.tolist(), key.tolist())), np.int64, len(key))
            own = state >= 0
            yield begin[own], end[own], anchor[own], key[own], state[own]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Surroundings of marked anchors; those that are not open only once per task."""
        sent: set[tuple] = set()
        halves = struct.Struct("<qq").unpack
        names = [field.split()[0] for field in PARTS.split(", ")]
        kinds = [pa.int64()] * 7 + [pa.binary()]
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in text_groups(batch.column(1)):
                found = []
                marks = batch.column(2).slice(first, len(texts))
                for doc, raw, marked_at in zip(ids[first:], texts, matching(texts, marks)):
                    text_key = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little", signed=True)
                    for begin, end, anchor, key, state in zip(*(column.tolist() for column in marked_at)):
                        part = raw[begin:end]
                        if state != OPEN:
                            if (key, part) in sent:
                                continue
                            if len(sent) >= REMEMBERED_PARTS:
                                sent.clear()
                            sent.add((key, part))
                        place = (doc, text_key, begin, part) if state == OPEN else (None,) * 4
                        found.append((anchor, key, *halves(hashlib.blake2b(part, digest_size=16).digest()), *place))
                if found:
                    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names=names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One suffix array for as many anchors as fit in a shard."""
        shard, size, anchor = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SHARD_BYTES and row[0] != anchor:
                    yield shared(shard)
                    shard, size = [], 0
                anchor = row[0]
                shard.append(row[1:])
                size += len(row[4]) + 1
        if shard:
            yield shared(shard)

    def shared(shard: list[tuple]) -> pa.RecordBatch:
        doc, text_key, begin, part = zip(*shard)
        # UTF-8 has no bytes over 0xF7, so all can be raised over the separator.
        text = np.frombuffer(b"\xff".join(part), np.uint8) + np.uint8(2)
        sizes = np.fromiter(map(len, part), np.int64, len(part)) + 1
        starts = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(part)), sizes)[: len(text)]
        at = repeated_strings(text, np.array(doc)[row], length)
        row = row[at]
        columns = [np.array(values)[row] for values in (doc, text_key, begin)]
        columns[2] = columns[2] + at - starts[row]
        return pa.record_batch([pa.array(column) for column in columns], names=["doc_id", "text_key", "begin"])

    by_id = rows.repartition("doc_id")
    with Scratch() as scratch:
        parts = scratch.stored(map_batches(by_id.join(marks, "doc_id"), send, PARTS), "marked-parts")
        opened = parts.where("part IS NOT NULL")
        differ = (F.min("digest") != F.max("digest")) | (F.min("digest_end") != F.max("digest_end"))
        kinds = parts.groupBy("anchor", "key").agg(differ.alias("differ"))
        unlike = scratch.stored(kinds.where("differ").select("anchor", "key", F.lit(OPEN).alias("unlike")), "unlike-parts")
        if not unlike.isEmpty():
            each = marks.select("doc_id", F.inline("marks")).join(unlike, ["anchor", "key"], "left")
            marks = stored(per_document(each.withColumn("state", F.coalesce("unlike", "state"))), "confirmed-marks")
            again = per_document(each.where("unlike IS NOT NULL").withColumn("state", F.col("unlike")))
            opened = opened.union(map_batches(by_id.join(again, "doc_id"), send, PARTS))
        parts = opened.select("anchor", "doc_id", "text_key", "begin", "part")
        parts = parts.repartition("anchor").sortWithinPartitions("anchor")
        shared_at = map_batches(parts, search, "doc_id long, text_key long, begin long")
        shared_at = shared_at.groupBy("doc_id").agg(F.collect_set(F.struct("text_key", "begin")).alias("shared"))
        shared_at = stored(shared_at, "shared-strings")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for first, texts in text_groups(batch.column(1)):
                marks, shared_in = (batch.column(i).slice(first, len(texts)) for i in (2, 3))
                for raw, shared, (begins, ends, _, _, state) in zip(texts, shared_in, matching(texts, marks)):
                    begins, ends = begins[state == COVERED], ends[state == COVERED]
                    if shared.is_valid:
                        text_key = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little", signed=True)
                        keys, starts = (shared.values.field(i).to_numpy() for i in range(2))
                        own = starts[keys == text_key]
                        begins, ends = np.concatenate([begins, own]), np.concatenate([ends, own + length])
                    spans.append([{"begin": begin, "end": end} for begin, end in merged(begins, ends)])
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([*batch.columns[:2], pa.array(spans, kind)], names=["doc_id", "text", "spans"])

    everything = (
        by_id.join(marks.withColumn("marks", F.filter("marks", lambda mark: mark.state == COVERED)), "doc_id", "left")
        .join(shared_at, "doc_id", "left")
        .select("doc_id", "text", "marks", "shared")
    )
    found = map_batches(everything, cover, "doc_id long, text binary, spans array<struct<begin:long,end:long>>")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != last_id, F.col("doc_id")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text, spans, kept, at = text.as_py(), spans.as_py(), hashlib.sha256(), 0
                for span in spans:
                    kept.update(text[at : span["begin"]])
                    at = span["end"]
                kept.update(text[at:])
                removed = sum(span["end"] - span["begin"] for span in spans)
                rows.append((doc, len(text), removed, len(spans), kept.hexdigest()))
            if rows:
                kinds = [pa.int64()] * 4 + [pa.string()]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    spans = repeated_spans(table(spark, folder, "documents"))
    return map_batches(spans, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
