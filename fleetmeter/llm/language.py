"""Compression-based language identification.

Each language is modeled as a zstandard raw-content dictionary of its words. A document is compressed with every
dictionary and assigned the language with the smallest output. It is rejected if the margin over the runner-up is
too small.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, filterfalse

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod

from fleetmeter.functions.sql import named
from fleetmeter.llm.batches import map_groups, map_rows, make_text_udf
from fleetmeter.llm.staging import workspace
from fleetmeter.llm.tables import TEXT, select_id_and_text
from fleetmeter.llm.words import tokenize_words
from fleetmeter.operators.ordered import over

UNDETERMINED = "und"
MIN_MARGIN = 0.005

# Back-references within a text quickly outweigh dictionary matches, so the text is compressed in independent frames
# with the words deduplicated within each frame.
_FRAME_WORDS = 256
# zstandard stores poorly compressible input uncompressed. Without padding, all languages would tie on a short text.
_PADDING = bytes(64)


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionary content per language, ordered by descending document count."""

    dictionaries: dict[str, bytes]


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 1024,
    max_bytes: int = 8 << 20,
    dictionary_bytes: int = 64 << 10,
    max_languages: int = 256,
) -> LanguageModel:
    """Build a compression dictionary for each ``lang`` from the most frequent words in its documents' ``text``.

    For each language, up to ``max_documents`` distinct texts are sampled by hash and added, untruncated, while their
    running size is below ``max_bytes``. Rows with a null language or no letters are ignored. Raises ``ValueError`` if
    there are more than ``max_languages`` languages, which also bounds the size of the model sent to each task.
    """

    def build_dictionary(key: tuple[str], rows: list[tuple[int, str]]) -> list[tuple]:
        counts = Counter(
            word for _, text in rows for word in set(_normalize_words(text))
        )
        # Matches near the end of a dictionary are the cheapest to encode, so the most frequent words go last.
        content = b" ".join(
            [b"", *sorted(counts, key=lambda word: (counts[word], word)), b""]
        )
        return [(*key, content[-dictionary_bytes:], rows[0][0])]

    labeled = docs.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").selectExpr(
        "CAST(lang AS string) AS lang",
        "xxhash64(text) AS draw",
        "octet_length(text) AS size",
        f"{TEXT} AS text",
    )
    buckets = labeled.groupBy("lang", pmod("draw", lit(max_documents)).alias("slot"))
    with workspace(docs.sparkSession, "languages") as save:
        candidates = save(
            buckets.agg(
                *named(
                    draw="min(draw)", size="min_by(size, draw)", documents="count(*)"
                )
            )
        )
        if candidates.select("lang").distinct().count() > max_languages:
            raise ValueError(f"the documents name more than {max_languages} languages")
        budgeted = candidates.selectExpr(
            "lang",
            "draw",
            f"sum(documents) {over(['lang'])} AS documents",
            f"sum(size) {over(['lang'], 'slot')} - size < {max_bytes} AS fits",
        )
        selected = labeled.join(broadcast(budgeted.filter("fits")), ["lang", "draw"])
        sample = (
            selected.groupBy("lang", "draw", "documents")
            .agg(*named(text="first(text)"))
            .drop("draw")
        )
        model_rows = map_groups(
            sample,
            ["lang"],
            build_dictionary,
            "lang string, content binary, documents bigint",
        ).collect()
    return LanguageModel(
        {
            row.lang: bytes(row.content)
            for row in sorted(model_rows, key=lambda row: (-row[2], row.lang))
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred``, ``score``, ``margin`` and ``rejected``.

    ``margin`` is the best language's relative reduction in compressed size over the runner-up, and a document is
    ``rejected`` if it is below ``min_margin``. ``score`` is the best language's normalized weight, where each extra
    compressed byte halves a language's weight. Ties go to the more frequent language.

    A text that is null or has no letters, or any text if the model is empty, is rejected as ``und`` with score 0.
    Texts are never truncated, and rows with null or duplicate ids are preserved. Only ``doc_id`` and ``text`` are
    read, and empty input returns no rows.
    """
    classifier = _LanguageClassifier(model, min_margin)
    schema = (
        "doc_id bigint, lang_pred string, score double, margin double, rejected boolean"
    )
    return map_rows(
        select_id_and_text(docs),
        lambda doc_id, text: [(doc_id, *classifier(text))],
        schema,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` would reject, preserving all columns and avoiding a shuffle.

    Raises ``ValueError`` if the model is empty, since it would reject every row.
    """
    if not model.dictionaries:
        raise ValueError(
            "the model knows no language; fit it on documents that have a lang"
        )
    classifier = _LanguageClassifier(model, min_margin)
    is_rejected = make_text_udf(
        docs.sparkSession, lambda text: classifier(text)[-1], "boolean"
    )
    return docs.filter(~is_rejected(expr(TEXT)))


def _normalize_words(text: str) -> Iterator[bytes]:
    """Tokenize a text, discarding case, punctuation and numbers, which do not reliably distinguish languages."""
    return filterfalse(bytes.isdigit, tokenize_words(text))


@dataclass
class _LanguageClassifier:
    """Classifies texts by language. Compressors cannot be pickled, so each task creates them lazily."""

    model: LanguageModel
    min_margin: float

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        # These parameters disable entropy coding of literals. Otherwise a dictionary with no matches could win.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            window_log=18,
            hash_log=17,
            min_match=5,
        )
        compressors = {}
        for lang, content in self.model.dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors[lang] = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
        return compressors

    def __call__(self, text: str) -> tuple[str, float, float, bool]:
        if not self._compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, True
        frames = [
            b" ".join([b"", *dict.fromkeys(words), _PADDING])
            for words in batched(_normalize_words(text), _FRAME_WORDS)
        ]
        sizes = {
            lang: sum(map(len, map(zstd.compress, frames or [b""])))
            for lang, zstd in self._compressors.items()
        }
        best_lang, *other_langs = sorted(sizes, key=sizes.get)
        margin = 1 - sizes[best_lang] / sizes[other_langs[0]] if other_langs else 1.0
        score = 1 / sum(0.5 ** (size - sizes[best_lang]) for size in sizes.values())
        return best_lang, score, margin, margin < self.min_margin
