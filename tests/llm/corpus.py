"""Builders for small synthetic corpora."""

import random
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetmeter.llm.staging import BROADCAST_VALUES_SETTING
from fleetmeter.sources.tables import table_path
from tests.builders import create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "a b best cluster component_id copies data draw host kept key label length page path piece root row row_hash "
    "row_id score size spans version vertex block content fault n original payload query rank repeated shard step term"
).split()


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    """Replace approximately ``fraction`` of the words in ``text`` with random tokens."""
    rng = random.Random(seed)
    return " ".join(
        f"z{rng.getrandbits(30)}" if rng.random() < fraction else word
        for word in text.split()
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones. Operators must preserve them without reading them."""
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs and add the clashing columns."""
    return with_clashing_columns(
        create_df(spark, "doc_id bigint, text string", list(rows))
    )


def read_shared_rows(data_dir: str, table: str) -> list[dict]:
    """Read a shared test table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in ("benchmark", "documents", "embeddings", "pages"):
            if Path(table_path(data_dir, name)).exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
                )
        return pa.table(conn.sql(sql))


def find_connected_components(
    vertices: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each vertex to the smallest vertex ID in its connected component, by merging sets."""
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


@contextmanager
def nothing_broadcast(spark: SparkSession):
    """Temporarily disable broadcasts to force the query plans used for corpora too large to broadcast."""
    config_keys = (BROADCAST_VALUES_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key in config_keys:
            spark.conf.unset(key)
