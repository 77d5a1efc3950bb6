"""Personal data in documents: format rules, and boosted trees over loose candidates.

Rules find spans that are certain by their format. Beside them, generators
propose anything that looks alike: long numbers, address-like words, long
codes. Gradient-boosted trees score a candidate by its format and by the
characters around it, having learnt from the candidates that rules confirm;
per kind, the score that nearly all confirmed ones reach is the threshold.
Everything runs inside Spark's own expressions and its tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.common import read
from tripflow.sources.storage import stored

#: Rules by kind, in the order of reports. Repeats are possessive and runs are
#: entered at their start only, which changes no match and keeps long runs linear.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose formats. Each match is only a candidate.
GENERATORS = {
    "address": r"(?<![^\s<>,;:()])[^\s@<>,;:()]++@[^\s@<>,;:()]++",
    "number": r"\+?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "code": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+",
}
#: What a text must contain for a pattern to be tried at all.
NEEDED = {"email": "@", "address": "@", "phone": "+"}
MARK = "\u0001"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
SECRET_NAME = r"(?i)(?:token|secret|password|api.?key)\s*[=:]\s*[\"']?$"

#: The trees are fitted on at most this many candidates, drawn by a hash of text and place.
TRAINING_ROWS = 20_000
#: The share of confirmed candidates of a kind that the threshold must let through.
CONFIRMED_SHARE = 0.98


def _parts(text: Column, kind: str, pattern: str) -> Column:
    """The text cut around the matches of a pattern: every second part is a match."""
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{MARK}$1{MARK}"), MARK, -1)
    return F.when(F.contains(text, F.lit(NEEDED[kind])), parts) if kind in NEEDED else parts


def _matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """All matches: ``text_id``, ``kind``, ``start`` and ``stop`` in code points, ``value`` and what stands around it."""
    text = F.translate("text", MARK, "\u0002")
    found = F.array(*[F.struct(F.lit(k).alias("kind"), _parts(text, k, p).alias("parts")) for k, p in patterns.items()])
    found = texts.select("text_id", F.explode(F.filter(found, lambda x: F.size(x.parts) > 1)).alias("found"))
    each = F.expr(
        "transform(sequence(1, size(found.parts) - 2, 2), i -> struct(length(found.parts[i - 1]) AS gap, "
        "found.parts[i] AS value, right(found.parts[i - 1], 24) AS before, left(found.parts[i + 1], 2) AS after))"
    )
    rows = found.select("text_id", "found.kind", F.posexplode(each).alias("at", "match")).select("text_id", "kind", "at", "match.*")
    rows = rows.dropDuplicates(["text_id", "kind", "at"])  # copies of a text are looked at once
    upto = Window.partitionBy("text_id", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap") + F.length("value")).over(upto)
    return rows.withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("value")).drop("at", "gap")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check-sum of card numbers."""
    reverse = F.split(F.reverse(_digits(value)), "")
    sums = F.transform(reverse, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(sums, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a rule's format is the real thing."""
    size = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$")
    if kind == "card":
        return F.when(size.between(16, 19), _luhn(value)).otherwise(False)
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def rule_spans(texts: DataFrame) -> DataFrame:
    """Spans that the rules find in ``texts`` (``text_id``, ``text``): ``text_id``, ``kind``, ``start``, ``stop``."""
    found = _matches(texts, RULES)
    valid = F.coalesce(*[F.when(F.col("kind") == k, _valid(k, F.col("value"))) for k in RULES])
    return found.where(valid).select("text_id", "kind", "start", "stop")


def candidates(texts: DataFrame) -> DataFrame:
    """What the generators propose, with the features of each candidate and whether a rule confirms it."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    size = F.length(value)
    share = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]", "")) / size
    number = value.rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$") | _valid("card", value) | (value.startswith("+") & _valid("phone", value))
    confirmed = (
        F.when(F.col("kind") == "address", value.rlike(r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+$"))
        .when(F.col("kind") == "number", number)
        .otherwise(before.rlike(SECRET_NAME))
    )
    features = {
        "is_number": F.col("kind") == "number",
        "is_code": F.col("kind") == "code",
        "size": F.least(size, F.lit(100)),
        "digits": F.least(F.length(_digits(value)), F.lit(100)),
        "digit_share": share("0-9"),
        "letter_share": share("A-Za-z"),
        "upper_share": share("A-Z"),
        "hex_share": share("0-9a-f"),
        "groups": F.size(F.split(value, "[^A-Za-z0-9]+")),
        "dots": size - F.length(F.replace(value, F.lit("."), F.lit(""))),
        "switches": F.size(F.split(F.substring(value, 1, 64), "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")),
        "after_space": before.rlike(r"(?:^|\s)$"),
        "after_quote": before.rlike("[\"'=:]$"),
        "plus": value.startswith("+"),
        "before_letter": after.rlike("^[A-Za-z0-9]"),
        "before_quote": after.rlike("^[\"']"),
    }
    columns = [v.cast("double").alias(k) for k, v in features.items()]
    named = F.when(F.col("kind") == "address", "email").when(F.col("kind") == "code", "secret").when(F.col("dots") == 3, "ip")
    named = named.when(F.col("digits") > 12, "card").otherwise("phone")
    rows = _matches(texts, GENERATORS).select("text_id", F.col("kind").alias("generator"), "start", "stop", confirmed.cast("int").alias("label"), "kind", *columns)
    return rows.withColumn("kind", named)


def scored_spans(found: DataFrame) -> DataFrame:
    """Candidates that the boosted trees accept: ``text_id``, ``kind``, ``start``, ``stop``.

    None are accepted where no rule confirms any, or where all are confirmed.
    """
    names = found.columns[found.columns.index("is_number") :]
    sample = found.orderBy(F.xxhash64("text_id", "start"), "text_id", "start", "generator").limit(TRAINING_ROWS)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    sample = stored(assembler.transform(sample).select("features", F.col("label").cast("double")), "pii-training")
    if sample.select("label").distinct().count() < 2:
        return found.select("text_id", "kind", "start", "stop").limit(0)
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=5, maxMemoryInMB=64).fit(sample)
    scored = model.transform(assembler.transform(found)).withColumn("score", vector_to_array("probability")[1])
    scored = stored(scored.select("text_id", "generator", "kind", "start", "stop", "label", "score"), "pii-scores")
    lowest = scored.where("label = 1").groupBy("generator").agg(F.percentile_approx("score", 1 - CONFIRMED_SHARE, 10_000).alias("lowest"))
    return scored.join(F.broadcast(lowest), "generator").where("score >= lowest").select("text_id", "kind", "start", "stop")


def personal_spans(documents: DataFrame) -> DataFrame:
    """Personal data in each distinct text of ``documents`` (column ``text``).

    Returns ``text_id`` (``xxhash64`` of the text), ``kind``, ``start`` and
    ``stop`` (code points, end exclusive) and ``by_rule``. Rules decide alone on
    their spans; the trees only add others. Null and empty texts have none.
    """
    texts = documents.select(F.xxhash64("text").alias("text_id"), F.col("text").cast("string")).where("text <> ''")
    ruled = rule_spans(texts).withColumn("by_rule", F.lit(True))
    added = scored_spans(stored(candidates(texts), "pii-candidates")).withColumn("by_rule", F.lit(False))
    known = ruled.select("text_id", "start", "stop").distinct()
    return ruled.union(added.join(known, ["text_id", "start", "stop"], "left_anti").select(ruled.columns))


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:stop`` joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts and a digest of what the rules find, and all spans."""
    documents = read(spark, root, "documents")
    order = F.array_position(F.array(*[F.lit(k) for k in [*RULES, "secret"]]), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "stop", "kind")
    spans = personal_spans(documents).groupBy("text_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans"), F.sort_array(F.collect_list(F.when(F.col("by_rule"), span))).alias("ruled")
    )
    spans = spans.select("text_id", "ruled", _listed("spans").alias("spans"))
    out = documents.select("doc_id", F.xxhash64("text").alias("text_id")).join(spans, "text_id", "left")
    counts = [F.expr(f"bigint(size(filter(coalesce(ruled, array()), s -> s.kind = '{k}')))").alias(f"n_{k}") for k in RULES]
    return out.select(
        "doc_id", *counts, F.sha2(F.coalesce(_listed("ruled"), F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans")
    )


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    All rows and columns stay; overlapping spans are replaced as one stretch.
    """
    before = Window.partitionBy("text_id").orderBy("start", F.desc("stop"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = personal_spans(documents).withColumn("upto", F.coalesce(F.max("stop").over(before), F.lit(0)))
    spans = spans.where("stop > upto").select("text_id", F.struct(F.greatest("start", "upto").alias("start"), "stop", "upto", "kind").alias("span"))
    spans = spans.groupBy("text_id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    clean = F.expr(
        "concat(array_join(transform(p.spans, s -> concat(substring(d.text, int(s.upto) + 1, int(s.start - s.upto)), "
        "'[', upper(s.kind), ']')), ''), substring(d.text, int(element_at(p.spans, -1).stop) + 1))"
    )
    rows = documents.alias("d").join(spans.alias("p"), F.xxhash64("d.text") == F.col("p.text_id"), "left")
    return rows.select(*[F.coalesce(clean, "d.text").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])
