"""Prefix filtering for an exact set similarity join between sets in different groups.

Under a global token ordering, two similar sets must share a token in their prefixes. See Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008). Here, tokens that occur in only one group, and so cannot produce
a match, sort first, followed by the rest in ascending frequency. This prunes sets with enough unique content, as well
as entire groups of duplicates that are not similar to any other group.

Most pairs that do share a prefix token are then pruned by the bitmap filter of Sandes, Teodoro and Melo (2020).
"""

import numpy as np
from pyspark.sql import DataFrame

from fleetmeter.functions.sql import named
from fleetmeter.llm.staging import Save, broadcast_if_small
from fleetmeter.operators.joins import join_summary

_BITMAP_WORDS = 16


def parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each token toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    num_bits = 64 * _BITMAP_WORDS
    return np.packbits(np.bincount(tokens % num_bits, minlength=num_bits) % 2).view(
        np.int64
    )


def build_prefix_lists(sets: DataFrame, threshold_pct: int, save: Save) -> DataFrame:
    """Return one row per prefix ``token`` of ``sets`` (``doc_id``, ``root``, distinct ``tokens``, ``bitmap``).

    Any two sets with different roots and a Jaccard similarity of at least ``threshold_pct`` percent appear together in
    some token's list. ``leader`` is the root of the list's largest group, and ``rivals`` counts the list's other sets.
    """
    tokens = sets.selectExpr(
        "doc_id", "root", "bigint(size(tokens)) AS size", "explode(tokens) AS token"
    )
    token_counts = tokens.groupBy("token").agg(
        *named(holders="count(*)", shared="min(root) != max(root)")
    )
    shared_tokens = tokens.join(
        broadcast_if_small(save(token_counts.filter("shared").drop("shared"))), "token"
    )
    # ``rest`` counts a set's tokens from this one onward, which bounds the overlap if this is the first shared token.
    suffix_length_expr = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY holders DESC, token DESC)"
    )
    ranked = shared_tokens.selectExpr(
        "token", "doc_id", "root", "size", f"bigint({suffix_length_expr}) AS rest"
    )
    prefixes = save(ranked.filter(f"100 * rest >= {threshold_pct} * size"))

    group_stats = prefixes.groupBy("token", "root").agg(
        *named(count="count(*)", probes=f"any({_in_probe_prefix(threshold_pct)})")
    )
    agg_exprs = named(
        leader="max((count, root)).root",
        rivals="sum(count) - max(count)",
        probed="any(probes)",
    )
    token_stats = (
        group_stats.groupBy("token")
        .agg(*agg_exprs)
        .filter("probed AND rivals > 0")
        .drop("probed")
    )
    prefixes_with_stats = join_summary(prefixes, token_stats, ["token"], ["doc_id"])
    return save(prefixes_with_stats.join(sets.select("doc_id", "bitmap"), "doc_id"))


def find_cross_group_pairs(prefix_lists: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate pairs ``a`` < ``b`` with different roots from the output of ``build_prefix_lists``.

    The result may contain duplicate pairs.
    """
    # Avoid self-joining a token's largest group: its sets probe lane 0, which contains only the other groups.
    set_struct = "struct(doc_id, root, size, rest, bitmap)"
    smaller = prefix_lists.filter(_in_probe_prefix(threshold_pct)).selectExpr(
        "token", "IF(root = leader, 0, 1) AS lane", f"{set_struct} AS x"
    )
    larger = prefix_lists.selectExpr(
        "token",
        "explode(IF(root = leader, array(1), array(0, 1))) AS lane",
        f"{set_struct} AS y",
    )
    hamming_distance = " + ".join(
        f"bit_count(x.bitmap[{word}] ^ y.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    candidates = smaller.join(larger, ["token", "lane"]).filter(
        "x.root != y.root AND (x.size, x.doc_id) < (y.size, y.doc_id) "
        f"AND {100 + threshold_pct} * least(x.rest, y.rest) >= {threshold_pct} * (x.size + y.size) "
        f"AND {100 + threshold_pct} * ({hamming_distance}) <= {100 - threshold_pct} * (x.size + y.size)"
    )
    return candidates.selectExpr(
        "least(x.doc_id, y.doc_id) AS a", "greatest(x.doc_id, y.doc_id) AS b"
    )


def _in_probe_prefix(threshold_pct: int) -> str:
    """Return a SQL predicate for tokens that can be a set's first match with a similar set of equal or greater size."""
    return f"{100 + threshold_pct} * rest >= {2 * threshold_pct} * size"
