"""Exact duplicates by chunk recipes.

A text is cut into chunks at places that its own characters decide, so equal
passages give equal chunks wherever they stand.  Each chunk gets a short
identifier, verified to stand for one chunk only, and a text becomes its
recipe: the ordered list of its chunks' identifiers.  Two texts are equal
exactly when their recipes are, so the comparison moves a few numbers for each
document instead of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import ascii_lower, materialized
from hourglass.sources.tables import read_table

#: A chunk ends at the first space between these letters after 512 characters, and after 4096 at the latest.
CHUNK_PATTERN = r"(?s).{512,4096}?[nrst] (?=[aeiou])|.{1,4096}"


def chunk_recipes(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """One row per document: doc_id, text_sha256, and its chunks' identifiers and digests in order.

    The text is read with A-Z in lower case; a null text counts as empty and
    has no chunks.  ``id_bits`` shortens the identifiers.
    """
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    chunks = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(CHUNK_PATTERN), F.lit(0)).alias("chunks"))
    short = lambda c: F.shiftright(F.xxhash64(c), 64 - id_bits)
    return chunks.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform("chunks", lambda c: F.struct(short(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"),
    )


def ambiguous_chunks(recipes: DataFrame) -> list[tuple[int, bytes, int]]:
    """Chunks whose identifier also stands for another chunk: (id, digest, number among them).

    Of n distinct chunks, about n * n / 2**65 are expected here: none in
    practice, and a few hundred for 10**11 chunks, so they fit on the driver.
    """
    distinct = recipes.select(F.explode("chunks").alias("c")).select("c.id", "c.digest").distinct()
    shared = [r.id for r in distinct.groupBy("id").count().where("count > 1").select("id").collect()]
    if not shared:
        return []
    found = sorted((r.id, bytes(r.digest)) for r in distinct.where(F.col("id").isin(shared)).collect())
    first = {}
    for i, (chunk_id, _) in enumerate(found):
        first.setdefault(chunk_id, i)
    return [(chunk_id, digest, i - first[chunk_id]) for i, (chunk_id, digest) in enumerate(found) if i > first[chunk_id]]


def verified_recipe(ambiguous: list[tuple[int, bytes, int]]) -> Column:
    """The ordered identifiers of ``chunks``; those of ambiguous chunks carry a number that tells them apart."""
    def identifier(chunk: Column) -> Column:
        number = F.lit(0)
        for chunk_id, digest, n in ambiguous:
            number = F.when((chunk["id"] == chunk_id) & (chunk["digest"] == F.lit(digest)), n).otherwise(number)
        return F.struct(chunk["id"].alias("id"), number.alias("number")) if ambiguous else chunk["id"]
    return F.transform("chunks", identifier)


def exact_duplicates(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Group the documents with equal texts; the largest doc_id of a group stays.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one
    row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.
    Texts that differ only in the case of A-Z are equal; null equals the empty
    text.  Rows that repeat a doc_id with its text are one document, and are
    kept or dropped together.  A null doc_id stays only in a group of such.
    """
    recipes = materialized(chunk_recipes(docs, id_bits))
    own = recipes.select("doc_id", "text_sha256", verified_recipe(ambiguous_chunks(recipes)).alias("recipe"))
    groups = own.groupBy("recipe", "text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Both sides are dealt out by the digest, so adaptive execution can split a text with very many copies.
    return own.select("doc_id", "text_sha256").join(groups.drop("recipe"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact duplicates of the stored documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
