"""Allow or block pages by their urls: fixed rules first, then the words in host and path.

Names such as ``freebetsonline`` are split into the most likely words, by the
Viterbi algorithm over word frequencies of all urls. Multinomial naive Bayes
then weighs these words. It learns from the urls themselves: one that holds a
word of a short list is an example to block, any other one to allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import read
from tripflow.sources.storage import stored

#: (verdict, host, beginning of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Words of sites that a text corpus should not hold.
BLOCK_WORDS = (
    "adult bet bets betting bingo casino cheap dating escort farm gambling hentai jackpot loan loans lottery nude pharmacy pills poker "
    "porn porno replica sex sexy slots spam torrent viagra warez webcam win xxx"
).split()
LONGEST_WORD = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column) -> Column:
    """The longest rule that fits, with its verdict; null where none does."""
    ordered = sorted(RULES, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith(f".{h}")) & path.startswith(p) for _, h, p in ordered]
    cases = [F.when(f, F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for f, (v, h, p) in zip(fits, ordered)]
    return F.coalesce(*cases)


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct ``name``s with their most likely ``words``.

    ``counts`` gives ``word`` and ``n``. Only parts that occur as words anywhere
    are looked up, by a join, so no dictionary is sent to the workers. Letters
    that no word covers are joined with their neighbours into one unknown word.
    """
    size = F.length("name")
    at = names.select("name", F.explode(F.sequence(F.lit(1), size)).alias("at"))
    parts = at.select("name", "at", F.explode(F.sequence(F.lit(2), F.lit(LONGEST_WORD))).alias("size")).where("at + size - 1 <= length(name)")
    parts = parts.withColumn("word", F.expr("substring(name, at, size)"))
    total = counts.agg(F.log(F.sum("n") + 1.0).alias("total"))
    known = parts.join(counts, "word").crossJoin(F.broadcast(total)).select("name", F.col("at") + F.col("size") - 1, "at", F.log("n") - F.col("total"))
    known = known.toDF("name", "end", "at", "score").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("end", "at", "score"))).alias("parts"))
    # best[i] is the best split of the first i letters: its score and where its last word begins
    best = F.expr(
        "aggregate(sequence(1, length(name)), array(struct(0D AS score, 0 AS at)), (best, i) -> concat(best, array("
        "array_max(concat(array(struct(element_at(best, i).score - 25D AS score, i AS at)), "
        "transform(filter(coalesce(parts, array()), p -> p.end = i), p -> struct(element_at(best, p.at).score + p.score AS score, p.at AS at)))))))"
    )
    back = F.expr(
        "aggregate(sequence(1, length(name)), struct(length(name) AS at, cast(array() AS array<string>) AS words), (s, i) -> if(s.at = 0, s, "
        "struct(element_at(best, s.at + 1).at - 1 AS at, concat(array(substring(name, element_at(best, s.at + 1).at, "
        "s.at - element_at(best, s.at + 1).at + 1)), s.words) AS words)), s -> s.words)"
    )
    spaced = F.array_join(F.transform(back, lambda w: F.when(F.length(w) == 1, w).otherwise(F.concat(F.lit(" "), w, F.lit(" ")))), "")
    return names.where(size > 0).join(known, "name", "left").withColumn("best", best).select("name", F.split(F.trim(spaced), " +").alias("words"))


def judge_urls(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. A null url
    or one without ``://`` has neither host nor path, and is allowed. Each
    distinct url counts once in learning, so copies and busy hosts weigh no more.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("matched", matching_rule(F.col("host"), F.col("path")))
    urls = rows.select("host", "path").distinct().withColumn("url_id", F.xxhash64("host", "path"))
    name = F.explode(F.split(F.concat_ws("/", F.regexp_replace("host", r"^(?:www|m|blog)\.|\.[a-z]+$", ""), F.lower("path")), "[^a-z]+"))
    names = stored(urls.select("url_id", "host", name.alias("name")).where("name <> ''").distinct(), "url-names")
    seeds = names.sparkSession.createDataFrame([(w, 5) for w in BLOCK_WORDS], "word string, n long")
    counts = names.where(f"length(name) BETWEEN 2 AND {LONGEST_WORD}").select("host", "name").distinct()
    counts = counts.groupBy(F.col("name").alias("word")).agg(F.count("*").alias("n")).where("n > 1")  # one host's own name is no word
    counts = stored(counts.union(seeds).groupBy("word").agg(F.sum("n").alias("n")), "url-words")
    split = stored(split_names(names.select("name").distinct(), counts), "name-words")  # so that the join may split a very common name
    words = stored(names.join(split, "name").select("url_id", F.explode("words").alias("word")), "split-urls")

    listed = words.groupBy("url_id").agg(F.max(F.col("word").isin(BLOCK_WORDS)).alias("listed"))
    by_word = words.join(listed, "url_id").groupBy("word").agg(F.count_if("listed").alias("blocked"), F.count_if(~F.col("listed")).alias("allowed"))
    by_word = stored(by_word, "word-classes")
    totals = by_word.agg(F.sum("blocked").alias("b"), F.sum("allowed").alias("a"), F.count("*").alias("v")).first()
    classes = listed.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    size = float(totals.v or 1)
    weight = F.log((F.col("blocked") + 1) / F.lit((totals.b or 0) + size)) - F.log((F.col("allowed") + 1) / F.lit((totals.a or 0) + size))
    prior = F.log(F.lit((classes[0] + 1.0) / (classes[1] + 1.0)))
    scores = words.join(by_word.select("word", weight.alias("weight")), "word").groupBy("url_id").agg((F.sum("weight") + prior).alias("score"))
    judged = rows.join(scores, F.xxhash64("host", "path") == F.col("url_id"), "left")
    verdict = F.coalesce("matched.verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("matched.rule").alias("rule"), verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict by its url."""
    return judge_urls(read(spark, root, "pages"))
