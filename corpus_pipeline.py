"""Turn a table of documents into packed training batches, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the columns of the
documents table; the last returns their places in batches. folder holds labels.parquet, which the
toxicity classifier learns from. Documents need a doc_id; rows without one do not pass the copy stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldprofile.llm import toxicity
from fieldprofile.llm.exact_copies import copy_groups
from fieldprofile.llm.packing import byte_tokens, pack
from fieldprofile.llm.repeats import remaining_texts
from fieldprofile.llm.simhash import near_copies
from fieldprofile.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    return docs.join(copy_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies."""
    first = near_copies(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one already holds."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    left = remaining_texts(docs, kept=others)
    values = {name: F.col("kept")[name] for name in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    values["n_chars"] = F.length("text").cast("long")
    return left.select(*(values[name].alias(name) for name in docs.columns))


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in a training batch."""
    return pack(docs, byte_tokens("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to documents.parquet in the folder; each result is written before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
