"""Training-corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.exact_dedup import drop_exact_duplicates
from opsledger.llm.language_mix import UNDETERMINED, has_letter, identify_languages, learn_languages
from opsledger.llm.source_mix import mix_documents
from opsledger.llm.text_near_dedup import near_duplicate_groups
from opsledger.llm.token_stream import decode_documents, encode_documents
from opsledger.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing label is filled in.

    Without any labelled text there is nothing to tell languages by: all documents with a letter stay, unlabelled.
    """
    model = learn_languages(docs)
    # Plain names keep the operator's own columns apart from any the documents bring.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text, lang = (F.col(f"c{docs.columns.index(c)}") for c in ("text", "lang"))
    if model.languages:
        found = (identify_languages(plain.withColumn("read", text), model, text_col="read")
                 .filter(F.col("lang_pred") != UNDETERMINED))
        label = F.coalesce(lang, F.col("lang_pred"))
    else:
        found, label = plain.filter(has_letter(text)), lang
    columns = [label if c == "lang" else F.col(f"c{i}")
               for i, c in enumerate(docs.columns)]
    return found.select(*[column.alias(c) for column, c in zip(columns, docs.columns)])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target proportions; documents of favoured sources come twice."""
    return mix_documents(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return decode_documents(encode_documents(docs, tokenizer), tokenizer)


STAGES = [
    ("language identification", known_language),
    ("exact de-duplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("token encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
