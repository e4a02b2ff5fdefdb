"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, written as Parquet and read
again, and returns the documents that stay; the last returns the packed
pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm import decontamination, languages, packing, quality, simhash
from cardsentry.llm.pretokens import tokenizer_json
from cardsentry.llm.tables import as_row, table
from cardsentry.sources.storage import shared_dir

#: A document is in no recognised language if none has this share of its words.
LEAST_SHARE = 1 / 3


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents mostly in a language that the labelled ones teach."""
    model = languages.learn_languages(docs.filter(~languages.held_out()))
    found = languages.predict_languages(as_row(docs), model, key="row", text="row.text")
    return found.filter((found.lang_pred != languages.UNKNOWN) & (found.score >= LEAST_SHARE)).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality counts and the classifier."""
    model = quality.learn_quality(docs, table(spark, data_dir, "labels"))
    return quality.judge_quality(as_row(docs), model, key="row", text="row.text").filter("kept").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every token of the documents stands in the training sequences."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("language", recognised_language),
    ("quality", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark passages", free_of_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each stage's result stays under the shared folder."""
    folder = f"{shared_dir(spark).rstrip('/')}/cardsentry/corpus-runs/{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
