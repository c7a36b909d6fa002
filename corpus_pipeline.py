"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory of the corpus tables. All stages except the last return the ``documents`` columns and pass extra columns
through unchanged. Texts are never truncated, and empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fleetmeter.llm.decontamination import drop_contaminated
from fleetmeter.llm.language import LanguageModel, drop_unidentified, fit_language_model
from fleetmeter.llm.near_duplicates import drop_near_duplicates
from fleetmeter.llm.packing import pack_documents
from fleetmeter.llm.secret_scan import redact_secrets
from fleetmeter.llm.staging import materialize
from fleetmeter.llm.tables import read_corpus_table
from fleetmeter.llm.tokenizer import Tokenizer

log = logging.getLogger(__name__)


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose language ``model`` cannot identify. By default the model is fitted on the corpus.

    Texts that are null, empty, contain no letters or tie between two languages are dropped. Each row is classified
    independently by its text. If no row has a ``lang`` to train on, log a warning and keep all texts with a letter.
    """
    model = model or fit_language_model(docs)
    if model.dictionaries:
        return drop_unidentified(docs, model)
    log.warning(
        "no document names its language, so only texts without a letter are dropped"
    )
    return docs.filter(col("text").rlike(r"\p{L}"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (five-word shingles, similarity of at least 0.8).

    Null and empty texts never match and are kept, as are rows with a null id. Only one row is kept per duplicate id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item.

    Rows are checked independently, regardless of id. Null and empty texts are kept. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates. Overlapping secrets are merged into one placeholder. A null text stays
    null and gets a null ``n_chars``.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, with at most one document per source in each sequence.

    Long texts are split into chunks, and a null or empty text takes up only its end-of-text token. Null sources never
    conflict, duplicate rows are packed once, and ties are broken by a hash.
    """
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
