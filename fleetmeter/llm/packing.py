"""Pack documents into training sequences with best-fit bin packing, keeping related documents in separate bins.

Only documents longer than a sequence are split, into full-length pieces and a remainder. Pieces with the same source
or duplicate cluster never share a sequence. Pieces are hash-partitioned into shards, which spreads a dominant source
or cluster evenly, and each shard is packed independently. Only token counts are shuffled, not text.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from xxhash import xxh3_64_hexdigest

from fleetmeter.llm.batches import cells, map_groups, map_rows, map_slices
from fleetmeter.llm.staging import materialize
from fleetmeter.llm.tables import DOC_ID, TEXT
from fleetmeter.llm.tokenizer import Tokenizer

CAPACITY = 2048

_DOCUMENT_SCHEMA = "doc_id bigint, text_hash bigint, source string, cluster string"
# Larger batches contain a higher proportion of repeated words, which only need to be encoded once.
_TOKEN_COUNT_BATCH_BYTES = 8 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    cluster_column: str | None = None,
    shard_pieces: int = 4096,
    copies_apart: bool = False,
) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``text``, ``source``) to a bin of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``text_hash``, ``source``, ``cluster``, the ``piece`` index, ``n_tokens``,
    ``bin_id`` and ``bin_offset``. Clusters, such as near-duplicate groups, are read from ``cluster_column``. By
    default, texts that are identical apart from whitespace and ASCII case form a cluster. With ``copies_apart``, such
    texts never share a bin even if ``cluster_column`` assigns them to different clusters.

    Every document ends with an end-of-text token, so a null or empty text takes one token. A null source or cluster
    never conflicts, and rows with a null id are packed normally. Rows are deduplicated on id, text, source and cluster.
    Ties are broken by a hash of the piece, so the result does not depend on row order or partitioning. Other columns
    are ignored, and empty input returns no rows.
    """

    def count_tokens(
        ids: pa.Array,
        hashes: pa.Array,
        sources: pa.Array,
        clusters: pa.Array,
        texts: pa.Array,
    ) -> tuple:
        if cluster_column is None:
            clusters = _dedup_digests(texts)
        dedup_keys = (
            _dedup_digests(texts) if copies_apart else pa.nulls(len(texts), pa.string())
        )
        return dedup_keys, ids, hashes, sources, clusters, tokenizer.count_all(texts)

    def pack_shard(key: tuple[int], pieces: list[tuple]) -> Iterator[tuple]:
        pieces.sort(key=lambda piece: piece[0])
        _, dedup_keys, *_, sources, clusters, _, sizes = zip(*pieces)
        for (_, _, *piece), (bin_number, offset) in zip(
            pieces, pack_best_fit(sizes, sources, clusters, capacity, dedup_keys)
        ):
            yield *piece, (key[0] << 32) + bin_number, offset

    cluster = lit(None) if cluster_column is None else docs[cluster_column]
    columns = (
        expr(DOC_ID),
        xxhash64("text"),
        col("source").cast("string"),
        cluster.cast("string"),
        expr(TEXT),
    )
    texts = docs.select(*columns).toDF(
        "doc_id", "text_hash", "source", "cluster", "text"
    )
    token_counts = map_slices(
        texts,
        count_tokens,
        f"copy string, {_DOCUMENT_SCHEMA}, length bigint",
        _TOKEN_COUNT_BATCH_BYTES,
    ).distinct()
    exploded = token_counts.selectExpr(
        "*", f"explode(sequence(0, int((length - 1) DIV {capacity}))) AS piece"
    )
    piece_sizes = exploded.selectExpr(
        "* EXCEPT (length)",
        f"int(least({capacity}, length - piece * {capacity}L)) AS n_tokens",
    )
    pieces = materialize(piece_sizes, "pieces")
    num_shards = pieces.count() // shard_pieces + 1
    sharded = pieces.selectExpr("xxhash64(*) AS draw", "*").withColumn(
        "shard", pmod("draw", lit(num_shards))
    )
    schema = (
        f"{_DOCUMENT_SCHEMA}, piece int, n_tokens int, bin_id bigint, bin_offset int"
    )
    return map_groups(sharded, ["shard"], pack_shard, schema, tasks=num_shards // 64)


def build_packed_sequences(
    docs: DataFrame,
    placements: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Build the sequences planned by ``pack_documents``, returning ``bin_id``, ``tokens``, ``doc_ids`` and ``offsets``.

    The documents, tokenizer and capacity must match those passed to ``pack_documents``. Texts are never truncated, and
    a null or empty text encodes to just the end-of-text token. Ids may be null, and duplicate rows fill each placement
    only once. Only ``doc_id`` and ``text`` are read from ``docs``, and empty input returns no rows.
    """

    def tokenize_and_split(doc_id: int, text_hash: int, text: str) -> Iterator[tuple]:
        return (
            (doc_id, text_hash, *piece)
            for piece in enumerate(batched(tokenizer.encode(text), capacity))
        )

    texts = docs.selectExpr(DOC_ID, "xxhash64(text) AS text_hash", f"{TEXT} AS text")
    pieces = map_rows(
        texts,
        tokenize_and_split,
        "doc_id bigint, text_hash bigint, piece int, tokens array<int>",
    )
    join_key = "struct(doc_id, text_hash, piece) AS key"
    placed_pieces = (
        pieces.selectExpr(join_key, "tokens")
        .dropDuplicates(["key"])
        .join(placements.selectExpr(join_key, "*"), "key")
    )
    bins = placed_pieces.groupBy("bin_id").agg(
        expr("array_sort(collect_list((bin_offset, doc_id, tokens))) AS parts")
    )
    return bins.selectExpr(
        "bin_id",
        "flatten(parts.tokens) AS tokens",
        "parts.doc_id AS doc_ids",
        "parts.bin_offset AS offsets",
    )


@dataclass(slots=True)
class _Bin:
    number: int
    room: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Open bins indexed by remaining capacity. A bitmask of those capacities finds the next larger one with a shift."""

    def __init__(self) -> None:
        self._by_room: dict[int, list[_Bin]] = defaultdict(list)
        self._rooms = 0

    def add(self, open_bin: _Bin) -> None:
        self._by_room[open_bin.room].append(open_bin)
        self._rooms |= 1 << open_bin.room

    def take_tightest(
        self, size: int, source_bit: int, cluster_bit: int
    ) -> _Bin | None:
        """Remove and return the fullest bin that fits the piece without a conflict, or ``None`` if there is none."""
        free_space = size
        while capacity_mask := self._rooms >> free_space:
            free_space += (capacity_mask & -capacity_mask).bit_length() - 1
            bucket = self._by_room[free_space]
            for index, candidate in enumerate(bucket):
                if not (
                    candidate.sources & source_bit or candidate.clusters & cluster_bit
                ):
                    if len(bucket) == 1:
                        self._rooms ^= 1 << free_space
                    return bucket.pop(index)
            free_space += 1
        return None


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    dedup_keys: Sequence[Hashable] = (),
) -> list[tuple[int, int]]:
    """Pack one shard and return the bin number and offset of each piece.

    Pieces from the most frequent source are placed first, since each needs its own bin anyway and other pieces can
    then fill those bins. The rest follow in descending order of size. ``dedup_keys`` is a second clustering, with the
    same conflict rule as ``clusters``.
    """
    source_bits = _assign_conflict_bits(sources)
    cluster_bits = _assign_conflict_bits(clusters)
    num_cluster_bits = max(cluster_bits, default=0).bit_length()
    for piece, bit in enumerate(_assign_conflict_bits(dedup_keys)):
        cluster_bits[piece] |= bit << num_cluster_bits
    open_bins = _OpenBins()
    num_bins = 0
    placements = [(0, 0)] * len(sizes)
    for piece in sorted(
        range(len(sizes)), key=lambda piece: (source_bits[piece] != 1, -sizes[piece])
    ):
        is_top_source = source_bits[piece] == 1
        target = (
            None
            if is_top_source
            else open_bins.take_tightest(
                sizes[piece], source_bits[piece], cluster_bits[piece]
            )
        )
        if target is None:
            target = _Bin(num_bins, capacity)
            num_bins = num_bins + 1
        placements[piece] = target.number, capacity - target.room
        target.room -= sizes[piece]
        target.sources |= source_bits[piece]
        target.clusters |= cluster_bits[piece]
        if target.room:
            open_bins.add(target)
    return placements


def _dedup_digests(texts: pa.Array) -> pa.Array:
    normalized = (
        text.lower().translate(None, b" \t\n\v\f\r")
        for text in cells(texts.cast(pa.large_binary()))
    )
    return pa.array(map(xxh3_64_hexdigest, normalized), pa.string())


def _assign_conflict_bits(values: Sequence[Hashable]) -> list[int]:
    """Map each repeated value to its own bit, most frequent lowest. Null and unique values cannot conflict and get 0."""
    repeated = [
        value
        for value, count in Counter(values).most_common()
        if count > 1 and value is not None
    ]
    bits = {value: 1 << rank for rank, value in enumerate(repeated)}
    return [bits.get(value, 0) for value in values]
