"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left and returns documents
with the same columns; the last returns the pieces of packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.llm.language_id import UNDETERMINED, identify_language
from tidepool.llm.mixing import mixed_texts
from tidepool.llm.near_duplicates import without_near_duplicates
from tidepool.llm.packing import pack_documents
from tidepool.llm.toxicity import score_toxicity
from tidepool.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by the table ``labels``."""
    return score_toxicity(docs, read_table(spark, data_dir, "labels"), keep_columns=True).filter("score < 0.5").select("row.*")


def drop_undetermined_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus knows; texts without letters go."""
    return identify_language(docs, keep_columns=True).filter(F.col("lang_pred") != UNDETERMINED).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share at least 80 percent of their five-word shingles."""
    return without_near_duplicates(docs, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The words that a mix with sources weighing 1, 2, 3 in turn takes, one row for each pass over a document."""
    return mixed_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1,024."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined_language),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared work folder and read again."""
    folder = fresh_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
