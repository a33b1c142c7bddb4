"""Counting word pieces without building them.

Greedy longest-match splitting of a word normally tries ever shorter prefixes
and starts again after each piece.  The automaton here reads every byte once:
it is the trie of the vocabulary with a failure link per node, and each link
stores how many pieces are complete when it is taken.  The count of a word is
the sum along its path, so very long words cost linear time too.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.llm.common import map_batches, table, text_bytes

#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000


class PieceAutomaton(NamedTuple):
    """``child`` maps ``node << 8 | byte`` to a node; the lists are indexed by node."""

    child: dict[int, int]
    fail: list[int]
    popped: list[int]
    at_end: list[int]

    def count(self, word: bytes) -> int:
        """Number of greedy longest-match pieces of ``word``."""
        child, fail, popped, at_end = self
        node = pieces = 0
        for byte in word:
            following = child.get(node << 8 | byte)
            while following is None:
                pieces += popped[node]
                node = fail[node]
                following = child.get(node << 8 | byte)
            node = following
        return pieces + at_end[node]


def build_automaton(vocabulary: Iterable[bytes]) -> PieceAutomaton:
    """Automaton of ``vocabulary``; every single byte counts as a piece even where it is missing."""
    child: dict[int, int] = {}
    complete = [False]
    for piece in (*(bytes([b]) for b in range(256)), *vocabulary):
        node = 0
        for byte in piece:
            key = node << 8 | byte
            if key not in child:
                child[key] = len(complete)
                complete.append(False)
            node = child[key]
        complete[node] = bool(piece)
    below: list[list[tuple[int, int]]] = [[] for _ in complete]
    for key, node in child.items():
        below[key >> 8].append((key & 255, node))
    fail, popped, at_end = ([0] * len(complete) for _ in range(3))
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for byte, node in below[parent]:
            if complete[node]:
                popped[node] = 1
            else:
                pieces, at = popped[parent], fail[parent]
                while at << 8 | byte not in child:
                    pieces += popped[at]
                    at = fail[at]
                popped[node], fail[node] = pieces, child[at << 8 | byte]
            at_end[node] = popped[node] + at_end[fail[node]]
            queue.append(node)
    return PieceAutomaton(child, fail, popped, at_end)


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_pieces(docs: DataFrame, vocabulary: Iterable[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_words`` and ``n_pieces``.

    Words are split at ASCII white space and each is matched with a leading
    space, as byte-level vocabularies store word starts.  Null and empty texts
    count 0; repeated rows are counted one by one; other columns are ignored.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(tuple(build_automaton(vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceAutomaton(*automaton.value).count

        class Counts(dict):
            def __missing__(self, word: bytes) -> int:
                if len(self) >= REMEMBERED_WORDS:
                    self.clear()
                n = self[word] = pieces(b" " + word)
                return n

        known = Counts()
        for batch in batches:
            n_words, n_pieces = [], []
            for text in batch.column(1):
                found = text.as_py().split()
                n_words.append(len(found))
                n_pieces.append(sum(map(known.__getitem__, found)))
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())],
                names=["doc_id", "n_bytes", "n_words", "n_pieces"],
            )

    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_bytes(text_col).alias("text"),
        F.octet_length(text_bytes(text_col)).cast("long").alias("n_bytes"),
    )
    return map_batches(rows, count, "doc_id long, n_bytes long, n_words long, n_pieces long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Word-piece length of every document, to budget training tokens before tokenizing."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_pieces(table(spark, folder, "documents"), read_vocabulary(path))
