"""The text operators applied to a folder of Parquet tables, one function for each result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldprofile.llm import pieces, quality, toxicity
from fieldprofile.llm.alignment import align
from fieldprofile.llm.exact_copies import copy_groups
from fieldprofile.llm.main_text import main_text
from fieldprofile.llm.neighbours import nearest
from fieldprofile.llm.packing import byte_tokens, pack
from fieldprofile.llm.repeats import remove_repeats
from fieldprofile.llm.simhash import near_copies
from fieldprofile.llm.token_counts import token_counts
from fieldprofile.llm.turns import repair
from fieldprofile.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(table(spark, folder, "pages"), "html", "page_id", "url").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of near-identical texts of every document."""
    found = near_copies(table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length("body")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("body", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, in pieces of at most 4096 byte tokens, placed in batches of 65536."""
    return pack(table(spark, folder, "documents"), byte_tokens("text"))


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The vocabulary pieces of every document, and a digest of the text they decode to.

    vocabulary is a SentencePiece model file; without one, piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = pieces.read_vocabulary(path)
    # Stored in between, so that no task runs the workers of both steps at once.
    encoded = work_dir(spark, "pieces")
    pieces.encode(table(spark, folder, "documents"), known).write.parquet(encoded)
    return pieces.decode(spark.read.parquet(encoded), known).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure accuracy."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~_remainder(5, 0)))
    return _judged(toxicity.score(docs, model), _remainder(5, 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out to measure accuracy."""
    stats = quality.measured(table(spark, folder, "documents"))
    model = quality.train(stats, table(spark, folder, "labels").where(~_remainder(3, 1)))
    return _judged(quality.score(stats, model), _remainder(3, 1))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold the same text but for white space, and which of them stays."""
    return copy_groups(table(spark, folder, "documents"), digest_all=True)


def counted_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of limit tokens.

    tokenizer_file is a tokenizer's .json file; without one, word_bpe_49k.json in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(table(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)


def aligned_tokens(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None, pieces_file: str | None = None
) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with a digest of the groups.

    Without files, byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    first = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    second = pieces_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, folder, "documents")
    return align(docs, first, second, of_groups=_digest).withColumnRenamed("groups", "groups_sha256")


def repaired_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ids, with a digest of what is left of it.

    turns has conv_id, turn, role, text; conversations without any get counts of 0.
    """
    repaired = repair(turns)
    # A digest needs the turns one after the other, but never more than a batch of them at once.
    digests = repaired.turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(
        "conv_id", F.concat("role", F.lit(":"), "text").alias("line")
    ).mapInArrow(_digests_of_lines, "conv_id long, repaired_sha256 string")
    found = repaired.audits.join(digests, "conv_id", "left")
    nothing = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return (
        ids.select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left")
        .fillna(nothing | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )


def _digests_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines of each id, which come in order."""
    current, sha = None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([current], pa.int64()), [sha.hexdigest()]], names=["conv_id", "repaired_sha256"])

    for batch in batches:
        for conv_id, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if sha and conv_id == current:
                sha.update(b"\n")
            else:
                if sha:
                    yield done()
                current, sha = conv_id, hashlib.sha256()
            sha.update(line.encode())
    if sha:
        yield done()


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest() if text else ""


def _remainder(divisor: int, wanted: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor == wanted


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
