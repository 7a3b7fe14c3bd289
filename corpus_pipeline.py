"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``; the last
returns the packed sequences' pieces.  ``run`` writes every stage's result under the
shared folder and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeward.llm import decontamination, exact_copies, jobs, packing, quality, similar_documents
from lakeward.sources.tables import read_table
from lakeward.workspace import Scratch


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones accepts."""
    model = quality.train_quality(docs, jobs.quality_labels(read_table(spark, data_dir, "labels")))
    return quality.without_low_quality(docs, model)


def no_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_copies.without_exact_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return similar_documents.one_of_each_group(docs)


def no_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark's items."""
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact copies", no_exact_copies),
    ("near-copies", no_near_copies),
    ("decontamination", no_benchmark_texts),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` table."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(name.replace(" ", "-"), stage(spark, docs, data_dir))
    return docs
