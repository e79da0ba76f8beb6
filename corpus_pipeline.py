"""Prepare a training corpus: drop junk and near-duplicates, redact secrets, mix, tokenise.

Every stage keeps all columns, whatever their names. A null text counts as an empty one, which
the quality classifier scores like any other. Exactly repeated rows are one document from the
second stage on. Rows without ``doc_id`` are never near-duplicates of others, and a missing
source is a source of its own. An empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from yearlens.llm import byte_pairs, mixing, near_duplicates, quality, secrets
from yearlens.llm.arrays import spare_name
from yearlens.llm.scratch import Scratch
from yearlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the folder's labels, rejects."""
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    score = spare_name(docs, "score")
    return quality.score_quality(docs, model, score).filter(F.col(score) >= quality.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a placeholder."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token ids; the rank file lies in the folder that TOKENIZER_DIR names."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.encode_documents(docs, ranks)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each on the written result of the last."""
    scratch = Scratch(spark, "corpus")
    docs, last = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
        if last:
            scratch.drop(last)
        last = name
    return docs
