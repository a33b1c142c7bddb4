"""Dropping lines that recur across documents up to their variable fields.

Lines are parsed like log messages, by a tree of fixed depth: the first level is
the number of tokens, the next ones are the leading tokens, and tokens with
digits are wildcards.  In a leaf, a token stays constant where most lines that
agree on the other tokens have it too; any other token is a variable field, and
so are tokens that too few lines have at that place.  Lines with the same
constants share a template, and so do identical lines, whatever they consist of.
All of this is counting, so a leaf may hold any number of lines.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.llm.common import Scratch, map_batches, stored, table, text_bytes

#: Documents with different texts in which a template recurs.
LEAST_DOCUMENTS = 10
#: Identical lines of so many tokens are dropped from two documents on, shorter ones from accordingly more.
LONG_LINE = 50
#: Leading tokens that are levels of the tree.
LEADING_TOKENS = 1
#: Parts of the tree whose tokens are counted one after the other, so that few are on disk at once.
TREE_PARTS = 4
#: Shorter lines are never dropped.
LEAST_TOKENS = 3
#: Share of a line's tokens that a template holds constant; tokens with digits never are.
CONSTANT_SHARE = 0.6
#: Share of the lines agreeing on the other tokens that have a constant token.
AGREEING_SHARE = 0.7

DIGIT = re.compile(rb"\d")
LINES = "doc_id long, text_key long, line_no int, tokens int, whole_a long, whole_b long, line string"


def parsed_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line of at least ``LEAST_TOKENS`` tokens.

    ``whole_a`` and ``whole_b`` are the digest of all its tokens; ``line`` has
    the tokens, wildcards for those with digits, joined by one space.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                for line_no, line in enumerate(text.as_py().split(b"\n")):
                    tokens = line.split()
                    if len(tokens) < LEAST_TOKENS:
                        continue
                    masked = whole = b" ".join(tokens)
                    if DIGIT.search(whole):
                        masked = b" ".join([b"<*>" if DIGIT.search(token) else token for token in tokens])
                    digest = struct.unpack("<qq", hashlib.blake2b(whole, digest_size=16).digest())
                    rows.append((doc, key, line_no, len(tokens), *digest, masked))
            if rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.record_batch(columns, names=names)

    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in LINES.split(", ")]
    rows = docs.select(
        F.col(id_col).cast("long"), F.xxhash64(F.col(text_col).cast("string")), text_bytes(text_col).alias("text")
    )
    return map_batches(rows, parse, LINES)


def leaf() -> Column:
    """The leaf of a line: its number of tokens with the leading ones."""
    return F.xxhash64("tokens", F.substring_index("line", " ", LEADING_TOKENS))


def leaf_tokens(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per constant-looking token of each line: ``pos`` and ``own_a``, the hash of leaf, place and token."""
    return (
        lines.select(*columns, leaf().alias("leaf"), F.posexplode(F.split("line", " ")).alias("pos", "token"))
        .where("token != '<*>'")
        .select(*columns, "pos", F.xxhash64("leaf", "pos", "token").alias("own_a"))
    )


def token_sets(lines: DataFrame, least_lines: int, scratch: Scratch) -> DataFrame:
    """The common tokens of each distinct line in ``lines`` that has enough of them.

    ``lines`` holds whole leaves.  Only common tokens are grouped by line: they are few, so every task gets their list.
    """
    counted = leaf_tokens(lines).groupBy("own_a").agg(F.count("*").alias("lines"))
    common = scratch.stored(counted.where(F.col("lines") >= least_lines).select("own_a"), "common-tokens")
    each = lines.groupBy("line_key", "tokens", "line").agg(F.count("*").alias("n"))
    sets = (
        leaf_tokens(each, "line_key", "tokens", "n")
        .join(F.broadcast(common), "own_a")
        .groupBy("line_key", "tokens", "n")
        .agg(
            F.bit_xor("own_a").alias("a"),
            F.bit_xor(F.xxhash64("own_a", "pos")).alias("b"),
            F.collect_list(F.struct("pos", "own_a")).alias("members"),
        )
        # One token less, as a line with another word in one place has.
        .where(F.size("members") + 1 >= CONSTANT_SHARE * F.col("tokens"))
    )
    return scratch.stored(sets, "token-sets")


def line_constants(lines: DataFrame, least_lines: int, scratch: Scratch) -> DataFrame:
    """``line_key`` and ``template`` of the distinct lines in ``lines`` that have enough constant tokens."""
    parts = [lines.where(F.pmod(leaf(), F.lit(TREE_PARTS)) == part) for part in range(TREE_PARTS)]
    sets = reduce(DataFrame.union, [token_sets(part, least_lines, scratch) for part in parts])
    # Sets of tokens are told apart by the exclusive or of two hashes, so one token is easily taken out.
    own_b = F.xxhash64("own_a", "pos")
    distinct = sets.groupBy("a", "b", "tokens").agg(F.sum("n").alias("lines"), F.first("members").alias("members"))
    taken_out = distinct.select("a", "b", "tokens", "lines", F.inline("members").alias("pos", "own_a")).withColumns(
        {
            "own_b": own_b,
            "rest_a": F.col("a").bitwiseXOR(F.col("own_a")),
            "rest_b": F.col("b").bitwiseXOR(own_b),
        }
    )
    places = F.sequence(F.lit(0), F.col("tokens") - 1)
    without = distinct.select(
        "tokens",
        F.explode(F.array_except(places, F.col("members.pos"))).alias("pos"),
        F.col("a").alias("rest_a"),
        F.col("b").alias("rest_b"),
        "lines",
    )
    rest = ["tokens", "pos", "rest_a", "rest_b"]
    agreeing = taken_out.select(*rest, "lines").union(without.select(*rest, "lines"))
    agreeing = agreeing.groupBy(rest).agg(F.sum("lines").alias("agreeing"))
    constants = (
        taken_out.join(agreeing, rest)
        .where(F.col("lines") >= AGREEING_SHARE * F.col("agreeing"))
        .groupBy("a", "b", "tokens")
        .agg(F.bit_xor("own_a").alias("kept_a"), F.bit_xor("own_b").alias("kept_b"), F.count("*").alias("kept"))
        .where(F.col("kept") >= CONSTANT_SHARE * F.col("tokens"))
    )
    template = F.struct(F.lit(False).alias("whole"), F.col("kept_a").alias("a"), F.col("kept_b").alias("b"), "tokens")
    return sets.join(constants, ["a", "b", "tokens"]).select("line_key", template.alias("template"))


def recurring_lines(
    docs: DataFrame, scratch: Scratch, least_documents: int = LEAST_DOCUMENTS, **columns: str
) -> DataFrame:
    """``doc_id``, ``text_key`` and ``line_nos`` of the lines to drop.

    The document with the smallest id keeps its lines of a template, so nothing
    is lost altogether.  Copies of a text count as one document.  Identical lines
    need fewer documents the longer they are: chance does not repeat long ones.
    """
    lines = scratch.stored(parsed_lines(docs, **columns).withColumn("line_key", F.xxhash64("line")), "lines")
    place = ["doc_id", "text_key", "line_no"]
    templates = scratch.stored(line_constants(lines, least_documents, scratch), "line-templates")
    whole = F.struct(F.lit(True).alias("whole"), F.col("whole_a").alias("a"), F.col("whole_b").alias("b"), "tokens")
    found = lines.select(*place, whole.alias("template")).union(
        lines.select(*place, "line_key").join(templates, "line_key").select(*place, "template")
    )
    by_length = F.greatest(F.lit(2), F.ceil(2 * LONG_LINE / F.col("template.tokens")))
    needed = F.when(F.col("template.whole"), F.least(F.lit(least_documents), by_length)).otherwise(least_documents)
    recurring = scratch.stored(
        found.groupBy("template", "text_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("template")
        .agg(F.count("*").alias("documents"), F.min(F.struct("doc_id", "text_key")).alias("first"))
        .where(F.col("documents") >= needed)
        .select("template", "first"),
        "recurring-templates",
    )
    return (
        found.join(recurring, "template")
        .where(~F.struct("doc_id", "text_key").eqNullSafe(F.col("first")))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )


def drop_recurring_lines(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs``, all rows and columns, without the lines that recur in other documents.

    Null and empty texts stay as they are.  Rows with the same id and text lose
    the same lines.  A text all of whose lines recur becomes empty.
    """
    with Scratch() as scratch:
        recurring = recurring_lines(docs, scratch, least_documents, id_col=id_col, text_col=text_col)
        dropped = stored(recurring, "dropped-lines")
    dropped = dropped.select(
        F.col("doc_id").alias("_dropped_id"),
        F.col("text_key").alias("_dropped_key"),
        F.col("line_nos").alias("_dropped_lines"),
    )
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_dropped_id")) & (
        F.xxhash64(F.col(text_col).cast("string")) == F.col("_dropped_key")
    )
    kept = F.filter(F.split(text_col, "\n", -1), lambda line, i: ~F.array_contains(F.col("_dropped_lines"), i))
    text = F.when(F.col("_dropped_lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(text_col) if name == text_col else F.col(f"`{name}`") for name in docs.columns]
    return docs.join(dropped, same, "left").select(columns)


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without recurring lines, and how many lines it lost."""
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1))
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", lines.alias("n_lines"), (F.length("text") > 0).alias("filled")
    )
    emptied = F.col("filled") & (F.col("text") == "")
    return drop_recurring_lines(docs).select(
        "doc_id", "text", "n_lines", (F.col("n_lines") - F.when(emptied, 0).otherwise(lines)).alias("n_dropped")
    )
