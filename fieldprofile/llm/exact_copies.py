"""Find documents whose texts are the same but for white space, without comparing all of them.

Groups are refined step by step: documents of equal length, then of equal leading characters, then
of equal SHA-256. Each step looks only at what the one before could not tell apart, and only texts that
the first two could not tell apart are hashed as a whole.

No text is ever shuffled. What a step leaves open goes to every task as a bitmap of fixed size, in which
each group sets one bit. Two groups may share a bit; then the next step looks at a few texts more, and the
result is the same. Everything is DataFrame expressions.

A group of any size is safe: counts and the choice of the document that stays are partial aggregates, so a
text that a third of all documents share reaches the shuffle once per task. Groups that hold a ten-thousandth
of the documents or more, ten thousand at most, are broadcast to their documents; smaller ones are joined.

Defined results for odd rows: a NULL text counts as empty, and all empty texts are copies of each
other. Rows without an id are left out. Rows that share an id are separate members of their
group. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldprofile.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
HEAD_CHARACTERS = 64
#: Bits of a step's bitmap, 8 MB in all, and of one of its rows, which Spark's bitmap functions fix.
BITMAP_BITS = 1 << 26
ROW_BITS = 1 << 15
#: The largest number of groups that are broadcast.
LARGE_GROUPS = 10_000


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    keep_id is the document that stays: most characters in its original text, then smallest id.
    text_sha256 is the digest of the text without white space. Documents that cannot have a copy
    need none and get NULL, unless digest_all asks for it.
    """
    bodies = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.length(_text(text_col)).alias("n_chars"),
        F.regexp_replace(_text(text_col), WHITE_SPACE, "").alias("body"),
    ).where("doc_id IS NOT NULL")
    size = F.length("body")
    head = F.xxhash64(size, F.substring("body", 1, HEAD_CHARACTERS))
    measured = materialize(bodies.select(size.alias("size"), head.alias("head")))
    same_size = _marked(measured, _repeated(measured, F.xxhash64("size")), F.xxhash64("size"))
    same_head = _repeated(same_size.where("marked"), F.col("head"))

    digest = F.sha2("body", 256)
    hashed = materialize(
        _marked(bodies, same_head, head).select(
            "doc_id",
            "n_chars",
            F.col("marked").alias("open"),
            (digest if digest_all else F.when(F.col("marked"), digest)).alias("text_sha256"),
        )
    )
    groups = materialize(
        hashed.where("open")
        .groupBy("text_sha256")
        .agg(
            F.max(F.struct("n_chars", (-F.col("doc_id")).alias("rank"))).alias("best"),
            F.count("*").alias("members"),
        )
        .where("members > 1")
        .select("text_sha256", (-F.col("best.rank")).alias("first_id"), "members")
    )
    is_large = F.col("members") * LARGE_GROUPS >= hashed.count()
    tried = hashed.join(F.broadcast(groups.where(is_large)), "text_sha256", "left")
    # Documents without a possible copy skip the join, where their missing digests would meet.
    rest = tried.where("open AND members IS NULL").drop("first_id", "members")
    placed = tried.where("NOT open OR members IS NOT NULL").unionByName(
        rest.join(groups.where(~is_large), "text_sha256", "left")
    )
    keep_id = F.coalesce("first_id", "doc_id")
    return placed.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("members", F.lit(1).cast("long")).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _repeated(rows: DataFrame, key: Column) -> DataFrame:
    """A bitmap of the keys, given as hashes, that occur more than once: at most 2048 rows of 4 KB."""
    place = F.pmod("key", F.lit(BITMAP_BITS))
    return (
        rows.groupBy(key.alias("key"))
        .count()
        .where("count > 1")
        .groupBy(F.floor(place / ROW_BITS).alias("bitmap_row"))
        .agg(F.bitmap_construct_agg(place % ROW_BITS).alias("bits"))
    )


def _marked(rows: DataFrame, bitmap: DataFrame, key: Column) -> DataFrame:
    """The rows with a column that says whether the bitmap has their key."""
    place = F.pmod(key, F.lit(BITMAP_BITS))
    byte = F.conv(F.hex(F.expr("substring(bits, bit DIV 8 + 1, 1)")), 16, 10).cast("long")
    return (
        rows.withColumns({"bitmap_row": F.floor(place / ROW_BITS), "bit": (place % ROW_BITS).cast("int")})
        .join(F.broadcast(bitmap), "bitmap_row", "left")
        .withColumn("marked", F.coalesce(F.getbit(byte, F.col("bit") % 8) == 1, F.lit(False)))
        .drop("bitmap_row", "bit", "bits")
    )
