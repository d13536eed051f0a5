"""License notices in documents.

Texts and templates are sets of word shingles. Text is cut into overlapping windows of about the
templates' lengths; a window and a template that share a MinHash value in some band are compared
exactly, shingles in their order. Where templates overlap, the passage counts for the closest one.
SPDX tags are read as they stand. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.common import saved, table
from tripflow.llm.license_notices import license_notices

SHINGLE = 5  # words
BANDS = 56  # of one value each: a window in which a template makes up 0.2 of what could be a license is missed once in 250,000 times
CONTAINED = 0.8  # of a template's shingles that must be in a passage
SHORT = 20  # shingles; templates with fewer must be there whole, as one or two of them tell versions apart

NOTICES = license_notices()
TAG = "(?i)SPDX-License-Identifier:"
_TERM = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"


def _within(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: Column, width: int = SHINGLE) -> Column:
    """Where shingles of ``width`` words start, and their hashes."""
    places = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(*[words[i + k] for k in range(width)]).alias("shingle")))


def _bands(shingles: Column) -> Column:
    def least(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))

    return F.posexplode(F.array(*map(least, range(BANDS)))).alias("band", "value")


def scan_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Find the ``notices`` (license, text) in the texts of ``docs`` (doc_id, text).

    Returns one row for each document and license found: doc_id, license, containment (the largest
    share of a notice's shingles that one passage holds) and at_word (where the first such passage
    has its first match). Case and punctuation do not matter. A notice of fewer than five words is
    one shingle; null and empty texts match nothing. Of notices that match the same passage only the
    license of the closest is reported. Rows that repeat a doc_id count as one document. The notices
    are sent to every task, so there should be thousands of them at most.
    """
    words = notices.select("license", _words(F.col("text")).alias("words")).where("words[0] <> ''").distinct()
    width = F.least(F.size("words"), F.lit(SHINGLE))
    pieces = F.coalesce(*[F.when(width == k, _shingles(F.col("words"), k)) for k in range(1, SHINGLE + 1)])
    templates = [
        (number, row["license"], row["width"], list({p["shingle"]: p["at"] for p in reversed(row["pieces"])}.items()))
        for number, row in enumerate(words.select("license", width.alias("width"), pieces.alias("pieces")).collect())
    ]
    if not templates:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("at_word")).limit(0)
    spans = sorted({1 << (len(t[3]) - 1).bit_length() for t in templates})
    widths = sorted({t[2] for t in templates})
    templates = docs.sparkSession.createDataFrame(
        [(n, name, 1 << (len(p) - 1).bit_length(), len(p), [s for s, _ in p], [at for _, at in p]) for n, name, _, p in templates],
        "template int, license string, span int, size int, wanted array<long>, places array<int>",
    )
    offsets = templates.select("template", "license", "size", F.explode(F.arrays_zip("wanted", "places")).alias("p")).select(
        "template", "license", "size", F.col("p.wanted").alias("shingle"), F.col("p.places").alias("offset")
    )

    # Only shingles of some template can make a window similar to one.
    hits = _within(_words(F.col("text")), lambda w: F.concat(*[_shingles(w, k) for k in widths]))
    found = saved(
        docs.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*")
        .join(F.broadcast(offsets.select("shingle").distinct()), "shingle", "left_semi").distinct()
    )
    # Windows of twice a span begin at every span, so that each passage of a span is whole in one.
    windows = (
        found.select("*", F.explode(F.array(*map(F.lit, spans))).alias("span"))
        .select("*", F.explode(F.array(F.floor(F.col("at") / F.col("span")), F.floor(F.col("at") / F.col("span")) - 1)).alias("window"))
        .groupBy("doc_id", "span", "window").agg(F.collect_set("shingle").alias("shingles"))
    )
    met = (
        windows.select("doc_id", "span", *[_bands(F.col("shingles"))])
        .join(F.broadcast(templates.select("template", "span", _bands(F.col("wanted")))), ["span", "band", "value"])
        .select("doc_id", "template").distinct()
    )
    # Shingles of one passage lie as far from its start as in the template, but for words put in or left out.
    slack = F.greatest(F.lit(4), F.floor(F.col("size") / 5))
    start = F.floor((F.col("at") - F.col("offset")) / slack)
    passage = ["doc_id", "template", "license", "size", "start"]
    matched = (
        found.join(F.broadcast(offsets), "shingle").join(met, ["doc_id", "template"])
        .select("*", F.explode(F.array(start, start - 1)).alias("start"))
        .groupBy(*passage).agg(F.count_distinct("shingle").alias("held"), F.collect_set("at").alias("places"))
        .where((F.col("held") == F.col("size")) | ((F.col("size") >= SHORT) & (F.col("held") >= CONTAINED * F.col("size"))))
    )
    # The closest template has most shingles there and fewest that are not.
    closest = F.max(F.struct(2 * F.col("held") - F.col("size"), "license")).over(Window.partitionBy("doc_id", "at"))["license"]
    return (
        matched.select(*passage, "held", F.explode("places").alias("at")).withColumn("own", (closest == F.col("license")).cast("int"))
        .groupBy(*passage, "held").agg(F.avg("own").alias("own"), F.min("at").alias("at")).where("own >= 0.5")
        .groupBy("doc_id", "license").agg(F.max(F.col("held") / F.col("size")).alias("containment"), F.min("at").alias("at_word"))
    )


def tagged_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that SPDX tags in the texts of ``docs`` (doc_id, text) name: doc_id, license, containment (1) and at_word.

    Each license of an expression counts; exceptions after WITH do not. The identifiers GPL-2.0 and
    GPL-2.0+, and others of that family, get their present names.
    """
    parts = docs.where(F.col("text").rlike(TAG)).select("doc_id", F.split("text", TAG).alias("parts"))
    count = lambda part: F.size(F.filter(_words(part), lambda w: w != "")) + 3  # the tag's own words
    parts = parts.select("doc_id", "parts", F.transform("parts", count).alias("counts")).select("doc_id", "counts", F.posexplode("parts").alias("part", "text")).where("part > 0")
    expression = F.regexp_extract("text", rf"^[ \t]*({_TERM}(?:[ \t]+(?:AND|OR|WITH|and|or|with)[ \t]+{_TERM})*)", 1)
    names = F.split(F.regexp_replace(F.regexp_replace(expression, rf"(?i)[ \t]+WITH[ \t]+{_TERM}", ""), r"[()]", ""), r"(?i)[ \t]+(?:AND|OR)[ \t]+")
    name = F.regexp_replace("name", r"[.:-]+$", "")
    name = F.regexp_replace(name, r"(?i)^((?:A|L)?GPL-[0-9.]+)\+$", "$1-or-later")
    name = F.regexp_replace(name, r"(?i)^((?:A|L)?GPL-[0-9.]+)$", "$1-only")
    at = F.aggregate(F.slice("counts", 1, F.col("part")), F.lit(0), lambda a, b: a + b) - 3
    return (
        parts.select("doc_id", at.alias("at"), F.explode(names).alias("name")).select("doc_id", "at", name.alias("license")).where("license <> ''")
        .groupBy("doc_id", "license").agg(F.lit(1.0).alias("containment"), F.min("at").alias("at_word"))
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and SPDX tags in all documents."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    notices = scan_licenses(docs, spark.createDataFrame(NOTICES, "license string, text string"))
    return notices.union(tagged_licenses(docs)).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("at_word").alias("at_word")
    )
