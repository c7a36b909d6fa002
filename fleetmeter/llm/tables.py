"""Corpus table reader, and the document projections and join keys shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64

from fleetmeter.sources.tables import table_path

DOC_ID = "CAST(doc_id AS bigint) AS doc_id"
TEXT = "coalesce(make_valid_utf8(text), '')"
TEXT_BYTES = "CAST(coalesce(text, '') AS binary)"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its stored schema, so vectors may be either float or double."""
    return spark.read.parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr(DOC_ID, f"{TEXT} AS text")


def row_key(docs: DataFrame) -> list[Column]:
    """Return a non-null join key (``row_id``, ``row_hash``) that identifies a text despite null or duplicate ids."""
    return [
        coalesce(docs["doc_id"].cast("bigint"), lit(0)).alias("row_id"),
        xxhash64(docs["text"]).alias("row_hash"),
    ]


def row_key_join_condition(docs: DataFrame, keyed_df: DataFrame) -> Column:
    """Return the join condition between ``docs`` and a DataFrame that has their ``row_key`` columns."""
    row_id, row_hash = row_key(docs)
    return (row_id == keyed_df["row_id"]) & (row_hash == keyed_df["row_hash"])
