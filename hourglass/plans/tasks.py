"""Task descriptions that name the same work in different words.

People write "Fit survival model", "survival model - fitting v3" and "run the
survival model (week 12)" for one task, which the task reports then scatter
over many rows.  Descriptions are compared by their words: counters such as
"v3" or "week 12" don't count, nor do word order, endings, small typing errors
and displaced spaces.  Two wordings are the same work if they agree in all but
at most two words each, which carry less than half of their weight; words that go
with many tasks ("run", "check") weigh little.

No pair of descriptions is ever compared.  Every wording is filed under what is
left of it when light words are dropped, and joins the most used wording that
is filed under the same words.  Descriptions may be long, so where a row is made for
each word or each way to drop words, a number or a digest stands for the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.filters import DateLike, filter_date_range
from hourglass.operators.lumping import effort_shares
from hourglass.operators.materialize import reuse_once
from hourglass.operators.scans import PLACE, in_order
from hourglass.plans.params import AUDIT_END, AUDIT_START
from hourglass.sources.exports import load_entries

#: Share of a wording's weight that dropped words may carry, and how many of its lightest words may be dropped.
DROPPED_SHARE, LIGHT_WORDS = 0.4, 6
#: A word is taken for a typing error of one that is used so many times as often; shorter words are left alone.
TYPO_RATIO, TYPO_LENGTH = 10, 5
SMALL_WORDS = ("a", "an", "and", "at", "by", "for", "from", "in", "of", "on", "or", "the", "to", "with")


def task_words(description: Column) -> Column:
    """Words of a description in order, without counters, small words and common endings; the whole text if none is left."""
    text = F.lower(F.trim(description))
    bare = F.regexp_replace(text, r"(?<![\p{L}\p{N}])\p{L}{1,5}[ .]?\p{N}+(?![\p{L}\p{N}])|\p{N}+", " ")
    words = F.filter(F.split(bare, r"[^\p{L}\p{M}]+"), lambda w: (w != "") & ~w.isin(*SMALL_WORDS))
    stem = lambda w: F.when(F.length(w) < 5, F.regexp_replace(w, "(?<=..)s$", "")).otherwise(
        F.regexp_replace(F.regexp_replace(w, "(?:ings?|ed|e?s|e)$", ""), r"([bdgmnprt])\1$", "$1"))
    return F.when(F.size(words) > 0, F.transform(words, stem)).otherwise(F.array(text))


def spelling_fixes(words: DataFrame) -> DataFrame:
    """For each word that looks like a typing error, the ``right`` one; ``words`` has ``word`` and its number of uses, ``n``.

    Two words that become equal when each loses a letter differ by a missing,
    an extra, a wrong or two swapped letters.  Each such remainder is answered
    by its most used word.
    """
    numbered = in_order(words.where(F.length("word") >= TYPO_LENGTH), [], ["word"]).withColumnRenamed(PLACE, "id")
    shorter = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.xxhash64(F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word")))))
    left = numbered.select("id", "n", F.explode(F.array_distinct(F.array_append(shorter, F.xxhash64("word")))).alias("left"))
    usual = left.groupBy("left").agg(F.max(F.struct("n", "id")).alias("usual"))
    fixes = left.join(usual, "left").where(F.col("usual.n") >= TYPO_RATIO * F.col("n")).groupBy("id").agg(F.max("usual")["id"].alias("right_id"))
    right = numbered.select(F.col("id").alias("right_id"), F.col("word").alias("right"))
    return numbered.join(fixes, "id").join(right, "right_id").select("word", "right")


def cores(weighted: Column) -> Column:
    """Digests of what is left of a wording for every way to drop up to two light words; ``weighted`` is an ascending array of (weight, word)."""
    total = F.aggregate(weighted, F.lit(0.0), lambda sum_, w: sum_ + w["weight"])
    last = F.least(F.size(weighted), F.lit(LIGHT_WORDS))
    # Positions from 0; position -1 drops nothing.
    drops = F.flatten(F.transform(F.sequence(F.lit(-1), last - 1), lambda i: F.transform(F.sequence(i, last - 1), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    weight = lambda i: F.when(i < 0, 0.0).otherwise(F.get(weighted, i)["weight"])
    light = F.filter(drops, lambda d: F.when(d["i"] == d["j"], weight(d["i"])).otherwise(weight(d["i"]) + weight(d["j"])) <= DROPPED_SHARE * total)
    return F.transform(light, lambda d: F.xxhash64(F.array_join(F.array_sort(F.transform(
        F.filter(weighted, lambda w, i: (i != d["i"]) & (i != d["j"])), lambda w: w["word"])), " ")))


def similar_tasks(entries: DataFrame) -> DataFrame:
    """One row per description: description, task (the most used description of the same work), entries and seconds.

    Null descriptions are left out.
    """
    tasks = entries.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("entries"), F.coalesce(F.sum("duration_s"), F.lit(0)).alias("seconds"))
    tasks = reuse_once(tasks.withColumn("words", task_words(F.col("description"))).withColumn("letters", F.xxhash64(F.array_join("words", ""))))

    # A displaced space changes the words but not the letters: the most used spelling of the letters tells the words.
    spelled = tasks.groupBy("letters").agg(F.max_by("words", F.struct("entries", "description")).alias("words"), F.sum("entries").alias("entries"))
    each = spelled.select("letters", "entries", F.explode("words").alias("word"))
    fixes = spelling_fixes(each.groupBy("word").agg(F.sum("entries").alias("n")))
    wordings = reuse_once(each.join(fixes, "word", "left").groupBy("letters", "entries").agg(
        F.array_sort(F.collect_set(F.coalesce("right", "word"))).alias("words")))

    # Wordings are numbered in the order of their texts, which decides between equally used ones.
    used = wordings.groupBy("words").agg(F.sum("entries").alias("entries")).withColumn("text", F.array_join("words", " "))
    used = in_order(used, [], ["text"]).select(F.col(PLACE).alias("wording"), "words", "entries")
    word = used.select("wording", "entries", F.explode("words").alias("word"))
    weight = F.log(1 + used.select(F.count(F.lit(1))).scalar() / F.col("holding"))
    weights = word.groupBy("word").agg(F.count(F.lit(1)).alias("holding")).select("word", weight.alias("weight"))
    weighted = word.join(weights, "word").groupBy("wording", "entries").agg(F.array_sort(F.collect_list(F.struct("weight", "word"))).alias("weighted"))
    filed = reuse_once(weighted.select("wording", "entries", F.explode(F.array_distinct(cores(F.col("weighted")))).alias("core")))
    most_used = filed.groupBy("core").agg(F.max(F.struct("entries", "wording")).alias("top"))
    joins = reuse_once(filed.join(most_used, "core").groupBy("wording").agg(F.max("top")["wording"].alias("joined")))

    groups = follow(joins)
    named = tasks.join(wordings.join(used.select("words", "wording"), "words").select("letters", "wording"), "letters").join(groups, "wording")
    names = named.groupBy("joined").agg(F.max_by("description", F.struct("entries", "description")).alias("task"))
    return named.join(names, "joined").select("description", "task", "entries", "seconds")


def follow(joins: DataFrame) -> DataFrame:
    """Replace what each wording joined by what that joined in turn, until all point to one that joined none."""
    while True:
        onward = joins.select(F.col("wording").alias("joined"), F.col("joined").alias("further"))
        moved = reuse_once(joins.join(onward, "joined").select("wording", F.col("further").alias("joined"), (F.col("further") != F.col("joined")).alias("moved")))
        joins = moved.select("wording", "joined")
        if not moved.where("moved").take(1):
            return joins


def effort_by_similar_task(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Share of hours per task, all descriptions of the same work together."""
    named = similar_tasks(filter_date_range(entries, start, end).where("duration_s is not null"))
    return effort_shares(named.select("task", "seconds"), "task", duration="seconds")


def group_similar_tasks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions of the whole history by the work that they name."""
    found = similar_tasks(load_entries(spark, tables_dir))
    return found.select("description", "task", "entries", (F.col("seconds") / F.lit(3600.0)).alias("hours"))


def effort_by_similar_task_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Task shares of the audit range, different wordings together."""
    return effort_by_similar_task(load_entries(spark, tables_dir), start, end)
