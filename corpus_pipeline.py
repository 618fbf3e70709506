"""From raw documents to packed training sequences, in four stages.

Toxic documents go first, then those whose language can't be told. Of each
group of near copies one document stays, and what is left is packed into
sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.language import fit_language, identify_language
from logloom.llm.packing import pack_documents
from logloom.llm.queries import byte_pair_file
from logloom.llm.simhash import drop_near_duplicates
from logloom.llm.toxicity import fit_toxicity, score_toxicity
from logloom.session import run_folder
from logloom.sources.tables import read_table

#: Documents that are toxic with this probability or more go.
TOXIC = 0.5
#: Documents go whose best language is less sure than this: null texts, texts without letters, and texts like none of the languages.
#: About one of 500 held-out texts scores less; sentences in other languages with Latin letters score 0.3 to 0.5.
LANGUAGE_SURE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return score_toxicity(docs, model, below=TOXIC)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return identify_language(docs, fit_language(docs, F.lit(True)), least=LANGUAGE_SURE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, byte_pair_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near copies", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each stage's result but the last is kept as a table in the shared folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
