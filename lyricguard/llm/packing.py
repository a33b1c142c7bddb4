"""Packing tokenized documents into fixed-length training sequences.

Every task packs the documents it reads, a bounded run of tokens at a time, so
nothing is shuffled.  Documents longer than a window fill windows of their own;
what remains of them and the short documents are dealt to windows by multiway
number differencing: two partial partitions are merged with opposing
imbalances, largest load to smallest, until one near-equal partition is left.
If a window of it exceeds the capacity, the run is dealt to one window more.
To make that rare, a run leaves 1/64 of each window free, and the last tokens of
a run are cut into short pieces that even out the loads.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lyricguard.llm.common import map_batches, table

#: How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are tokenized at once.
SECTION_CHARS = 1 << 20
#: Encoded words that a Python worker remembers.
REMEMBERED_WORDS = 300_000
#: Windows of one differencing run.
RUN_WINDOWS = 48

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long"
)


class WordEncoder(dict):
    """Token ids of a text as little-endian unsigned 32-bit bytes.

    A word after a single space never shares a token with its neighbours, so
    its ids are looked up.  Words beside further white space have no entry of
    their own (``None``); their section is encoded as a whole.

    The tokenizer's JSON file, if it lies beside the ranks, names added tokens
    such as the end of a text.  Sections that hold one are left to the tokenizer.
    """

    def __init__(self, rank_path: str):
        super().__init__()
        self.rank_path = rank_path
        self.encoding: tiktoken.Encoding | None = None
        self.tokenizer: Tokenizer | None = None
        self.json_path = os.path.splitext(rank_path)[0] + ".json"
        self.added: list[str] = []
        if os.path.exists(self.json_path):
            with open(self.json_path, encoding="utf-8") as file:
                self.added = [token["content"] for token in json.load(file)["added_tokens"]]

    def plain(self, text: str) -> bytes:
        if self.encoding is None:
            with open(self.rank_path, "rb") as lines:
                ranks = {base64.b64decode(p): int(rank) for p, rank in (line.split() for line in lines if line.strip())}
            self.encoding = tiktoken.Encoding(
                "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def with_added(self, text: str) -> bytes:
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_file(self.json_path)
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        alone = bool(word) and not word[0].isspace() and not word[-1].isspace()
        ids = self[word] = self.plain(" " + word) if alone else None
        return ids

    def encode(self, text: str) -> bytes:
        out = []
        for section in sections(text, SECTION_CHARS):
            if any(token in section for token in self.added):
                out.append(self.with_added(section))
                continue
            first, *rest = section.split(" ")
            if first[-1:].isspace() or not first and rest and not rest[0]:
                out.append(self.plain(section))
                continue
            try:
                out.append(self.plain(first) + b"".join(map(self.__getitem__, rest)))
            except TypeError:
                out.append(self.plain(section))
        return b"".join(out)


def sections(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only between a word and the single space after it."""
    if len(text) <= size:
        yield text
        return
    between, begin = re.compile(r"(?<=\S)(?= \S)"), 0
    while begin < len(text):
        cut = between.search(text, begin + size)
        end = cut.start() if cut else len(text)
        yield text[begin:end]
        begin = end


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``lengths`` in ``windows`` groups of near-equal sums (Karmarkar and Karp's method)."""
    if windows == 1:
        return [list(range(len(lengths)))]
    # A partial partition: loads ascending with what each holds, as nested pairs of indexes.
    heap = [(-n, i, [(0, None)] * (windows - 1) + [(n, i)]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, one = heapq.heappop(heap)
        _, _, other = heap[0]
        merged = [
            (a + b, held if more is None else more if held is None else (held, more))
            for (a, held), (b, more) in zip(one, reversed(other))
        ]
        merged.sort(key=_load)
        heapq.heapreplace(heap, (merged[0][0] - merged[-1][0], i, merged))
    return [_members(held) for _, held in heap[0][2]]


def _load(slot: tuple) -> int:
    return slot[0]


def _members(held) -> list[int]:
    found, open_ = [], [held]
    while open_:
        at = open_.pop()
        if isinstance(at, tuple):
            open_.extend(at)
        elif at is not None:
            found.append(at)
    return found


def deal(lengths: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows of at most ``capacity``, as few as differencing reaches."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        dealt = difference(lengths, windows)
        if all(sum(lengths[i] for i in window) <= capacity for window in dealt):
            return [window for window in dealt if window]
        windows += 1


def pack_documents(
    docs: DataFrame,
    rank_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack the rows of ``docs`` into sequences of at most ``capacity`` tokens.

    One row per piece of a document: ``start`` and ``length`` in the document's
    ids (its tokens, then ``end_id``), their crc32, ``doc_tokens``, and the
    piece's sequence and offset there.  Each id lies in exactly one piece.
    ``sequence_tokens`` is the fill of the sequence: the last tokens of a task
    go to sequences whose lengths are powers of two, which need no padding.

    Null and empty texts are the end id alone; repeated rows are packed again;
    other columns are ignored.  ``capacity`` is a power of two.
    """
    # A Python worker keeps a broadcast value between tasks, and so the words it has encoded.
    kept = docs.sparkSession.sparkContext.broadcast({})
    end = array("I", [end_id]).tobytes()
    planned = capacity - capacity // 64
    change, change_piece = 2 * capacity, max(1, capacity // 32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept.value.setdefault("encoder", WordEncoder(rank_path)).encode
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        open_pieces: list[tuple] = []  # (document's id, its ids, start, length) not yet in a sequence
        open_tokens = 0
        shorter: list[tuple] = []

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset, fill = 0, sum(piece[3] for piece in pieces)
            for doc, ids, start, length in pieces:
                crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                rows.append((doc, start, length, crc, len(ids) // 4, sequence, offset, fill))
                offset += length
            sequence += 1

        def split_at(tokens: int) -> tuple[list[tuple], list[tuple]]:
            """The open pieces up to ``tokens`` tokens, and the rest."""
            head, room = [], tokens
            for i, (doc, ids, start, length) in enumerate(open_pieces):
                if length > room:
                    cut = [(doc, ids, start, room)] if room else []
                    return head + cut, [(doc, ids, start + room, length - room), *open_pieces[i + 1 :]]
                head.append(open_pieces[i])
                room -= length
            return head, []

        def deal_out(windows: int) -> None:
            """Pack the first open pieces into ``windows`` sequences, or a few more."""
            nonlocal open_pieces, open_tokens
            run, open_pieces = split_at(windows * planned)
            open_tokens -= windows * planned
            small = 0
            while run and small < change:
                doc, ids, start, length = run.pop()
                small += length
                cuts = range(start, start + length, change_piece)
                shorter.extend((doc, ids, at, min(change_piece, start + length - at)) for at in cuts)
            run += shorter
            shorter.clear()
            for window in deal([piece[3] for piece in run], capacity):
                place([run[i] for i in window])

        def written() -> pa.RecordBatch:
            names = [field.split()[0] for field in PIECES.split(", ")]
            batch = pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)], names=names)
            rows.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                tokens, start = len(ids) // 4, 0
                while tokens - start >= capacity:
                    place([(doc, ids, start, capacity)])
                    start += capacity
                    if len(rows) >= 50_000:
                        yield written()
                if start < tokens:
                    open_pieces.append((doc, ids, start, tokens - start))
                    open_tokens += tokens - start
                if open_tokens >= RUN_WINDOWS * planned:
                    deal_out(RUN_WINDOWS)
            if rows:
                yield written()
        if open_tokens >= capacity:
            deal_out(open_tokens // capacity)
        while open_tokens:
            size = min(capacity, 1 << (open_tokens.bit_length() - 1))
            run, open_pieces = split_at(size)
            place(run)
            open_tokens -= size
        if rows:
            yield written()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, pack, PIECES)


def packed_sequences(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(table(spark, folder, "documents"), path)
