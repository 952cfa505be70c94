"""Tag suggestions: held-out accuracy where tags follow descriptions, and no loss elsewhere."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hourglass.plans import tagging
from hourglass.sources.exports import load_entries


def _held_out_accuracy(entries, frac: int = 5):
    tagged = entries.where(F.col("tags").isNotNull())
    test = F.pmod(F.xxhash64("export_id", "line_no"), F.lit(frac)) == 0
    hidden = tagged.where(test).withColumn("truth", F.col("tags")).withColumn("tags", F.lit(None).cast("string"))
    train = tagged.where(~test)
    got = tagging.suggest_missing_tags(train.unionByName(hidden.drop("truth")))
    scored = got.join(hidden.select("export_id", "line_no", "truth"), ["export_id", "line_no"])
    acc = scored.select(F.avg((F.col("suggested_tag") == F.col("truth")).cast("double"))).first()[0]
    top = train.groupBy("tags").count().orderBy(F.col("count").desc()).first()["tags"]
    base = hidden.select(F.avg((F.col("truth") == top).cast("double"))).first()[0]
    return acc, base, scored.count(), hidden.count()


def test_learns_tags_that_follow_descriptions(spark):
    # Made-up entries for the test: the task words decide the tag 80 % of the time.
    rng = random.Random(1)
    words = {"drafting results": "Manuscript preparation", "cleaning data": "Analysis",
             "budget sheet": "Grant preparation", "reviewer replies": "Revisions"}
    tags = list(words.values())
    rows = []
    for i in range(4000):
        task = rng.choice(list(words))
        tag = words[task] if rng.random() < 0.8 else rng.choice(tags)
        rows.append((i // 100, i, f"{task} #{rng.randrange(500)}", rng.choice(["Acme", "Birch", None]),
                     rng.choice(["Atlas", "Beacon"]), tag))
    entries = spark.createDataFrame(rows, "export_id long, line_no long, description string, client string, "
                                          "project string, tags string")
    acc, base, scored, hidden = _held_out_accuracy(entries)
    assert scored == hidden
    assert acc > 0.75 and acc > base + 0.3


def test_never_worse_than_majority_on_stored_entries(spark, sf001):
    entries = load_entries(spark, sf001).select("export_id", "line_no", "description", "client", "project", "tags")
    acc, base, scored, hidden = _held_out_accuracy(entries)
    assert scored == hidden
    assert acc >= base - 0.02


def test_every_untagged_entry_gets_one_suggestion(spark, odd_dir):
    entries = load_entries(spark, odd_dir)
    got = tagging.suggest_missing_tags(entries)
    untagged = entries.where(F.col("tags").isNull()).count()
    assert got.count() == untagged
    assert got.select("export_id", "line_no").distinct().count() == untagged
    assert got.where(F.col("suggested_tag").isNull()).count() == 0
