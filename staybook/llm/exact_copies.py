"""Exact copies of texts by progressive refinement.

Texts are equal when they are identical after white space (the space and U+0009
to U+000D) is taken out. Rows are first grouped by the length of what is left,
then, where a length repeats, by a hash of its first characters, and only where
that repeats too is the whole text hashed. Each level sends one row for each
class that repeats, never one for each text.

The classes found so far are broadcast to the next level's scan while there are
at most `CLASSES` of them. Beyond that, the next level reads every text that the
last broadcast classes let through, which takes longer and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.llm.tables import read, staged
from staybook.operators.groups import with_group

PREFIX = 64
CLASSES = 200_000


def without_space(text: Column) -> Column:
    """The text without white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """`key, keep_id, group_size, kept` for every row, and the columns `carry`.

    Of equal texts, the row with the most characters stays, then that with the
    smallest key (a null key last), and of fully equal rows any one. `keep_id`
    is the key of the row that stays and `group_size` the number of rows with
    the text. Null texts equal empty ones and those of mere white space. Rows
    that repeat a key count each. An empty table gives an empty result."""
    texts = docs.select(without_space(F.col(text)).alias("_text"))
    length = F.length("_text").alias("_length")
    prefix = F.xxhash64(F.substring("_text", 1, PREFIX)).alias("_prefix")

    def repeated(rows: DataFrame, *columns: str) -> DataFrame:
        found = staged(rows.groupBy(*columns).count().where("count > 1").select(*columns), "repeated-classes")
        return F.broadcast(found) if found.count() <= CLASSES else None

    lengths = repeated(texts.select(length), "_length")
    rows = texts.select(length, prefix)
    prefixes = repeated(rows if lengths is None else rows.join(lengths, "_length", "left_semi"), "_length", "_prefix")

    rows = docs.select(
        F.col(key).alias("_key"), without_space(F.col(text)).alias("_text"), F.length(text).alias("_chars"),
        *[F.col(c).alias(f"_carry{i}") for i, c in enumerate(carry)]) \
        .select("*", length, prefix)
    alone = F.lit(False)
    if prefixes is not None:
        rows = rows.join(prefixes.withColumn("_again", F.lit(True)), ["_length", "_prefix"], "left")
        alone = F.col("_again").isNull()
    elif lengths is not None:
        rows = rows.join(lengths.withColumn("_again", F.lit(True)), "_length", "left")
        alone = F.col("_again").isNull()
    hashed = staged(rows.select(
        "_key", F.coalesce("_chars", F.lit(0)).alias("_chars"), F.monotonically_increasing_id().alias("_row"),
        F.when(~alone, F.unhex(F.sha2("_text", 256))).alias("_digest"),
        *[f"_carry{i}" for i in range(len(carry))]), "hashed-texts")

    stays = F.min(F.struct((-F.col("_chars")).alias("chars"), F.col("_key").isNull().alias("unnamed"),
                           F.col("_key").alias("key"), F.col("_row").alias("row"))).alias("_stays")
    groups = hashed.where("_digest is not null").groupBy("_digest").agg(F.count("*").alias("_size"), stays) \
        .where("_size > 1")
    grouped = with_group(hashed, groups, "_digest", "_size")
    return grouped.select(
        F.col("_key").alias(key),
        F.when(F.col("_size").isNull(), F.col("_key")).otherwise(F.col("_stays.key")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("_size").isNull() | (F.col("_stays.row") == F.col("_row"))).alias("kept"),
        *[F.col(f"_carry{i}").alias(c) for i, c in enumerate(carry)])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, each with the digest of its text."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(without_space(F.col("text")), 256).alias("text_sha256"))
    return exact_copies(docs, carry=("text_sha256",))
