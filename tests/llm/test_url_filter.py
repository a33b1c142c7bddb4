"""Address parsing, rules, word segmentation and the verdicts of the model; all addresses are made up."""

import math
import random
import re
from functools import cache

from pyspark.sql import functions as F

from lyricguard.llm.url_filter import judge_urls, likeliest_words, word_counts

PAGES = "page_id long, url string, host string"
RULES = (("net", "/", "block"), ("shop.net", "/en/", "allow"), ("com", "/de", "block"))


def by_hand(url):
    """Host, path and rule, read off the definition."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url[url.index("://") + 3 :]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host) :])[0]
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = [d + p for d, p, _ in RULES if ("." + host).endswith("." + d) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def texts(spark):
    return spark.createDataFrame([("the cheap flower shop sells the best free tea in town " * 20,), (None,), ("",)], "text string")


def test_hosts_paths_and_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "HTTP://Shop.NET/en/a?b#c", "http://a.shop.net/de/", "http://net", "http://net?x=/",
        "x://anet/en/", "http://a.com/de://b", "http://É.com/d\ne", "a://b://c/d", "http://u@x.com:80/de/?q", "http://" + "long" * 20000 + ".com/de",
        "http://x.org/" + "9/" * 50000, "http://x.org/", "http://x.org/",
    ]
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)], PAGES).repartition(3)
    got = judge_urls(pages, texts(spark), RULES).collect()
    assert len(got) == len(urls)
    verdicts = {d + p: v for d, p, v in RULES}
    for r in got:
        assert (r.host, r.path, r.rule) == by_hand(urls[r.page_id])
        assert r.verdict == verdicts.get(r.rule, "allow")


def test_names_are_cut_into_their_likeliest_words():
    rng = random.Random(6)
    counts = {"".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 90) for _ in range(25)}
    total = 1000
    share = lambda word: math.log(counts[word] / total) if word in counts else -math.log(total) - 2.3 * len(word)
    for _ in range(200):
        name = "".join(rng.choices("abcd", k=rng.randint(1, 9)))

        @cache
        def best(rest):
            return max((share(rest[:k]) + best(rest[k:]) for k in range(1, len(rest) + 1)), default=0.0)

        found = [(i, k, counts[name[i : i + k]]) for i in range(len(name)) for k in range(1, 5) if name[i : i + k] in counts and i + k <= len(name)]
        words = likeliest_words(name, found, total)
        assert "".join(words) == name
        assert math.isclose(sum(map(share, words)), best(name), abs_tol=1e-9)


def test_joined_words_and_the_company_of_listed_ones(spark):
    rng = random.Random(7)
    urls = [f"http://{rng.choice(['flower', 'tea', 'best'])}shop{rng.choice(['', '-town'])}.org/en/{i}" for i in range(300)]
    urls += [f"http://{word}jackpot{i % 9}.org/en/{i}" for i, word in enumerate(["casino", "poker", "bets"] * 20)]
    urls += ["http://jackpot.org/en/1", "http://freeteashop.org/en/1"]
    counts = texts(spark).union(spark.createDataFrame([("jackpot",)], "text string"))
    got = judge_urls(spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], PAGES), counts, ())
    found = {r.page_id: (r.host_words, r.verdict) for r in got.collect()}
    assert found[300][0] == ["casino", "jackpot", "org"]
    assert found[361] == (["free", "tea", "shop", "org"], "allow")
    # No listed word is in this one: it is known by the company of its word.
    assert found[360] == (["jackpot", "org"], "block")
    assert all(found[i][1] == ("block" if i >= 300 else "allow") for i in range(360))


def test_word_counts_cover_whole_texts(spark):
    frame = spark.createDataFrame([("Tea tea, " * 5000 + "last",), (None,), ("supercalifragilisticexpialidocious",)], "text string")
    assert {tuple(r) for r in word_counts(frame).where(F.col("n") > 0).collect()} == {("tea", 10000), ("last", 1)}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], PAGES), texts(spark)).count() == 0
