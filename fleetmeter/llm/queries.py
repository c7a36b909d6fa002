"""Predefined queries that apply each corpus operator to a full table. Every query takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.sql import literal, is_in
from fleetmeter.llm.decontamination import flag_contaminated
from fleetmeter.llm.embedding_duplicates import embedding_duplicate_groups
from fleetmeter.llm.language import fit_language_model, identify_languages
from fleetmeter.llm.near_duplicates import near_duplicate_groups
from fleetmeter.llm.packing import pack_documents
from fleetmeter.llm.quality import fit_quality_model, score_quality
from fleetmeter.llm.repeats import remove_repeats
from fleetmeter.llm.search import build_search_index, search
from fleetmeter.llm.secret_scan import PATTERN_KINDS, scan_secrets
from fleetmeter.llm.staging import broadcast_if_small
from fleetmeter.llm.tables import read_corpus_table
from fleetmeter.llm.tokenizer import Tokenizer
from fleetmeter.llm.toxicity import fit_toxicity_model, score_toxicity
from fleetmeter.llm.url_filter import classify_urls
from fleetmeter.llm.warc import archive_pages, read_archived_pages
from fleetmeter.session import new_scratch_dir

# Predicates for the documents held out from training and used to evaluate model accuracy.
LANGUAGE_HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 = 2"
LABEL_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"

MIN_QUALITY = 0.3
# Toxicity labels are binary. Two distinct cue words raise a toxic document to grade 2, and four raise it to grade 3.
SEVERITY_CUE_STEPS = (2, 4)
# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and return the best alignment if it does."""
    return flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document, or each chunk of a long one.

    No sequence contains two documents that share a source, are exact duplicates, or belong to the same
    ``near_duplicate_documents`` group.
    """
    docs = _read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "source", "xxhash64(text) AS text_id"
    )
    # Key on the text hash so that rows with a null or duplicate ID are also assigned to a group.
    groups = near_duplicate_groups(
        docs.selectExpr("text_id AS doc_id", "text"), shingle_words=2
    )
    duplicates = broadcast_if_small(
        groups.filter("NOT kept").selectExpr("doc_id AS text_id", "component_id")
    )
    clustered_docs = docs.join(duplicates, "text_id", "left").selectExpr(
        "*", "coalesce(component_id, text_id) AS cluster"
    )
    return pack_documents(
        clustered_docs, Tokenizer.load(), cluster_column="cluster", copies_apart=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document with a model trained on 75% of the documents."""
    docs = _read_documents(spark, data_dir)
    languages = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {LANGUAGE_HELD_OUT}"))
    )
    return languages.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "* EXCEPT (doc_id)"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=2
    ).drop("n_rows")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quality score and predicted label for each document, from a model trained on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    return score_quality(
        docs, fit_quality_model(docs, _read_training_labels(spark, data_dir))
    ).selectExpr(
        "doc_id",
        f"{LABEL_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
        "* EXCEPT (doc_id, score)",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes, returning removal counts, the remaining text and its digest."""
    return remove_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "text",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``URL_RULES`` entry that applies to each page. Pages that match no rule are allowed."""
    values_sql = ", ".join(f"({', '.join(map(literal, rule))})" for rule in URL_RULES)
    rules = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS rules(verdict, host, path)"
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those matches' spans, and all spans found."""

    def format_findings(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"

    pattern_findings = f"filter(findings, f -> {is_in('f.kind', PATTERN_KINDS)})"
    return scan_secrets(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_findings(pattern_findings)}, 256) AS base_sha256",
        f"{format_findings('findings')} AS spans",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and expected severity (0 to 3) with a model trained on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    grades = _read_training_labels(spark, data_dir).selectExpr(
        "doc_id", "toxic AS grade"
    )
    scores = score_toxicity(docs, fit_toxicity_model(docs, grades, SEVERITY_CUE_STEPS))
    return scores.selectExpr("*", f"{LABEL_HELD_OUT} AS held_out")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group within its label, at a cosine similarity of at least 0.93."""
    return embedding_duplicate_groups(read_corpus_table(spark, data_dir, "embeddings"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return search(
        build_search_index(_read_documents(spark, data_dir)),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives, storing duplicate payloads of 1,000+ bytes as revisit records."""
    archive_dir = new_scratch_dir(spark, "archives")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir).drop("url")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(f"NOT {LABEL_HELD_OUT}")
