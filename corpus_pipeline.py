"""Clean a text corpus for training a language model, in stages.

Each stage takes the documents that the one before it left, changes or drops some, and
returns them with the columns they had. The last turns texts into subword pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonekit.llm.decontamination import drop_leaks
from zonekit.llm.line_dedup import remove_repeated_lines
from zonekit.llm.minhash_join import keep_one_of_each_class
from zonekit.llm.subword_pieces import default_model, encode_documents, load_pieces
from zonekit.llm.tables import documents, stored
from zonekit.llm.toxicity import drop_toxic, fit_on_stored_labels
from zonekit.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, fit_on_stored_labels(spark, documents(spark, tables_dir), tables_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of lines that occurred before from the texts."""
    return remove_repeated_lines(docs).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return keep_one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as subword pieces."""
    return encode_documents(docs, load_pieces(default_model()))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("pieces", pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written before the next stage."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
