"""Spelling variants of the words of a corpus, each led back to the form that most texts use.

One inserted, deleted or replaced letter changes the multiset of a word's letters by two at most. Seen
as binary vectors, such multisets are within a Hamming distance of two. The letters of the alphabet
are dealt to PARTS parts; a distance of two touches two of them at most, so near words agree in all
the others. Each choice of parts that may agree is a signature, and near words share at least one.
Words that share a signature are joined and verified by their edit distance, so none is missed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import saved

RUN = "[A-Za-zÀ-ÿ]+"
# Letters by how often they occur in European languages, so that the parts are about equally telling.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = 5
SHORTEST = 6  # letters of a word that is looked at
RARE = 5  # occurrences that a word needs
LEAD = 5  # times as often must a form occur as its variant


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every run of at least ``shortest`` letters of ``docs`` (doc_id, text): doc_id, word.

    A-Z are lower-cased, other letters stay as they are. Null texts have none.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word"))
    capitals = "".join(map(chr, range(65, 91)))
    lower = F.when(F.col("word").rlike("[À-Þ]"), F.translate("word", capitals, capitals.lower())).otherwise(F.lower("word"))
    return runs.where(F.length("word") >= shortest).select("doc_id", lower.alias("word"))


def word_counts(words: DataFrame, shortest: int = SHORTEST, rare: int = RARE) -> DataFrame:
    """How often each ``word`` occurs, for those of at least ``shortest`` letters and ``rare`` occurrences: word, n."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rare)


def signatures(word: Column, end: int) -> Column:
    """What near words have in common: the letters of all but two parts, and ``end`` letters at one end.

    An edit leaves the first or the last ``end`` letters of a word of at least twice as many alone;
    they keep words apart that have similar letters in another order.
    """
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    parts = [F.regexp_replace(letters, f"[^{LETTERS[p::PARTS]}]", "") for p in range(PARTS)]
    return F.array(*[
        F.xxhash64(F.lit(i), *[parts[p] for p in same], side)
        for i, same in enumerate(combinations(range(PARTS), PARTS - 2))
        for side in (F.concat(F.lit("<"), F.left(word, F.lit(end))), F.concat(F.lit(">"), F.right(word, F.lit(end))))
    ])


def near_words(counts: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """All ordered pairs of words of ``counts`` (word, n) that one edit tells apart: word, n, near, near_n."""
    signed = counts.select("word", "n", F.explode(signatures(F.col("word"), shortest // 2)).alias("signature"))
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    pairs = signed.join(other, "signature").where(
        (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    ).select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """Follow the forms of ``forms`` (word, form) to the last one: word, root. Each round doubles the step."""
    steps = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = saved(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(counts: DataFrame, shortest: int = SHORTEST, lead: int = LEAD) -> DataFrame:
    """Lead each word of ``counts`` (word, n) of at least ``shortest`` letters to the form it is a variant of.

    Its form is the word one edit away that occurs most, if that is at least ``lead`` times (2 or
    more) as often; ties go to the first in code-point order. Returns word, form (null if none), root
    (the last of the forms of forms, the word itself if it has none), n, n_near (words one edit away)
    and form_n. Each word is to have one row; null words are left out, as are other columns.
    """
    counts = saved(counts.select("word", F.col("n").cast("long").alias("n")).where(F.length("word") >= shortest))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(counts, shortest).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.order") >= lead * F.col("n")
    near = saved(near.select(
        "word", "n_near", F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.order")).alias("form_n")
    ))
    return counts.join(near, "word", "left").join(roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
