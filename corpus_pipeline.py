"""Turn stored documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
works on all that the step before it kept; ``run`` writes every step's result
to the cluster's shared folder and reads it back for the next one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.decontamination import decontaminate
from clickrank.llm.language import UNKNOWN, identify, profiles
from clickrank.llm.near_text import drop_near_duplicates
from clickrank.llm.packing import pack, tokenize, vocabulary_path
from clickrank.llm.tables import positional, stored
from clickrank.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no letters, and so no language."""
    plain, names, old = positional(docs)
    # Without labelled documents there are no profiles; an empty one still tells texts with letters from others.
    known = profiles(docs) or {"unlabelled": np.zeros(0, np.int64)}
    told = identify(plain, known, names["text"])
    return told.where(F.col("lang_pred") != UNKNOWN).select(old)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give the token ids of every piece of every document their place in a training sequence."""
    return pack(stored(tokenize(docs, vocabulary_path()), "pieces")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces with their token ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
