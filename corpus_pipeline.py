"""Clean a corpus of documents and pack it into training sequences.

Toxic documents go first, then near copies, then repeated passages; personal data in what
is left is replaced by pseudonyms, and the texts are tokenised and packed.  Every stage
works on all rows the one before it kept, and is written as Parquet before the next reads
it, so a lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import packing, passages, pseudonyms, simhash, toxicity
from playmetrics.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model learnt from the `labels` table finds harmless."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(toxicity.labelled_documents(docs, labels))
    return toxicity.harmless(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Rows that repeat an id count as one document; a row without an id stays.
    """
    groups = simhash.near_duplicates(docs)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each repeated passage only where it occurs first."""
    return _measured(passages.remove_repeated_passages(docs), docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put linkable pseudonyms in the place of personal data."""
    return _measured(pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece with its place in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, packing.word_tokenizer()))


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs`, with `n_chars` (where there is one) of the new text."""
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return changed.select(*[size.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; results lie under `spark.checkpoint.dir`."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
