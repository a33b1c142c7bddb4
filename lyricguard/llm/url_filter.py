"""Judging web addresses by a rule list and, where no rule fits, by the words in them.

Host names run words together, so they are split first: of all ways to cut a
name, Viterbi's algorithm takes the one whose words are likeliest by their counts
in a text corpus.  Names meet the counts in a join on their substrings, which
spreads over the cluster whatever the sizes of both.  A multinomial naive Bayes
model then scores host words and path tokens together.  It learns from all
addresses, those whose host holds a listed word being the ones to block, so that
words which keep such company count against a host as well.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.functions.python_side import ship_package
from lyricguard.llm.common import stored, table

#: Host with its path prefix, and the verdict for all addresses below it.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words that mark a host as unwanted.
LISTED_WORDS = (
    "adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "lottery", "pills", "poker", "porn",
    "sex", "slots", "spam", "viagra", "warez", "xxx",
)
#: Least share of the corpus that a listed word is taken to have.
LISTED_SHARE = 1e-5
#: Longest word looked for in a name; longest name that the domain name system allows, others stay whole.
LONGEST_WORD, LONGEST_NAME = 16, 63
#: Slots of the token table, and the count added to each.
TOKEN_SLOTS, SMOOTHING = 1 << 18, 1e-3

NO_LETTERS = r"[^\p{L}]+"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host, path = (F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)([^?#]*)", part) for part in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule for a host or a domain above it whose path starts the address's path, and its verdict."""
    name = verdict = F.lit(None).cast("string")
    for domain, prefix, decision in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        name = F.when(fits, domain + prefix).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word of at most ``LONGEST_WORD`` letters occurs in all of ``texts``."""
    words = texts.select(F.explode(F.split(F.lower(text_col), NO_LETTERS)).alias("word"))
    return words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def likeliest_words(name: str, found: Sequence[tuple[int, int, int]], total: int) -> list[str]:
    """Cut ``name`` into the words with the highest product of shares.

    ``found`` has start, length and count of the known words in it.  An unknown
    word's share falls tenfold with each letter.  Of equal cuts the one with the
    longer last word is taken.
    """
    known = {(start, size): math.log(count / total) for start, size, count in found}
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            max(
                (best[start][0] + known.get((start, end - start), -math.log(total) - 2.3 * (end - start)), -start)
                for start in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        start = -best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented_names(names: DataFrame, counts: DataFrame, listed: Sequence[str] = LISTED_WORDS) -> DataFrame:
    """``name`` and its ``words`` for each distinct name of at most ``LONGEST_NAME`` letters."""
    spark = names.sparkSession
    ship_package(spark)
    total = F.coalesce(counts.select(F.sum("n")).scalar(), F.lit(0)) + 1000
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    longest = F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)
    parts = starts.select("name", "start", F.explode(F.sequence(F.lit(1), longest)).alias("size")).withColumn(
        "word", F.substring("name", F.col("start"), F.col("size"))
    )
    share = F.when(F.col("word").isin(*listed), F.ceil(total * LISTED_SHARE)).otherwise(0)
    found = parts.join(counts, "word", "left").withColumn("n", F.greatest("n", share))
    word = F.when(F.col("n") > 0, F.struct(F.col("start") - 1, "size", "n"))
    cut = F.udf(lambda *found: likeliest_words(*found), "array<string>")
    grouped = found.groupBy("name").agg(F.collect_list(word).alias("found"))
    return grouped.select("name", cut("name", "found", total).alias("words"))


def host_words(hosts: DataFrame, counts: DataFrame, listed: Sequence[str] = LISTED_WORDS) -> DataFrame:
    """The words of each distinct ``host``, in order."""
    parts = hosts.select("host", F.posexplode(F.split("host", NO_LETTERS)).alias("at", "name")).where("name != ''")
    names = parts.where(F.length("name") <= LONGEST_NAME).select("name").distinct()
    words = parts.join(segmented_names(names, counts, listed), "name", "left")
    in_order = F.array_sort(F.collect_list(F.struct("at", F.coalesce("words", F.array("name")).alias("words"))))
    return words.groupBy("host").agg(F.flatten(in_order["words"]).alias("host_words"))


def judge_urls(
    pages: DataFrame,
    texts: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    listed: Sequence[str] = LISTED_WORDS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per row of ``pages`` with host, path, host words, rule and verdict (allow or block).

    ``texts`` (column ``text``) gives the word counts.  A rule decides where one
    fits, else the model.  Addresses without a host have no words and are allowed,
    unless most addresses are to be blocked.  Repeated rows are judged alike, and
    other columns are left out.
    """
    host, path = split_url(F.col(url_col).cast("string"))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    # Stored, as the model is fitted in several passes.
    words = stored(host_words(rows.select("host").distinct(), word_counts(texts), listed), "host-words")
    # Numbers in paths tell nothing by their value.
    tokens = F.filter(F.split(F.regexp_replace("path", r"\d+", "0"), r"[^\p{L}0]+"), lambda token: token != "")
    rows = rows.join(words, "host", "left").withColumn("host_words", F.coalesce("host_words", F.array().cast("array<string>")))
    marked = F.arrays_overlap("host_words", F.array(*map(F.lit, listed))).cast("double")
    rows = rows.select("*", F.concat("host_words", F.transform(tokens, lambda t: F.concat(F.lit("/"), t))).alias("tokens"))
    slots = HashingTF(inputCol="tokens", outputCol="features", numFeatures=TOKEN_SLOTS)
    # One address without words for each verdict, so that both always occur.
    both = pages.sparkSession.createDataFrame([(0.0, []), (1.0, [])], "label double, tokens array<string>")
    learnt = slots.transform(rows.select(marked.alias("label"), "tokens").unionAll(both))
    scored = NaiveBayes(smoothing=SMOOTHING).fit(learnt).transform(slots.transform(rows))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", "host_words", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the address of every web page."""
    judged = judge_urls(table(spark, folder, "pages"), table(spark, folder, "documents"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "host_words")
