"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on everything that the stage
before it kept, and returns a DataFrame that is written as Parquet and read again
as the next stage's documents. All stages but the last keep the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.llm import exact_dedup, near_dedup, packing, quality, toxicity
from ridestream.session import run_dir
from ridestream.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that the quality rules reject, and documents that lose too much or fail as a whole.

    ``n_chars`` follows the cleaned text; all other columns stay as they are, also
    those that share a name with a result of the rules.
    """
    judged = quality.judge(docs.select("text", F.struct("*").alias("document"))).where("kept")
    cleaned = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text")}
    return judged.select(*(cleaned.get(f.name, F.col("document").getField(f.name)).cast(f.dataType).alias(f.name)
                           for f in docs.schema.fields))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic, as learned from the labels table."""
    return toxicity.clean_documents(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.kept_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.kept_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packing plan."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
