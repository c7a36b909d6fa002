"""A memory-mapped lookup table for executors, with rows sorted by the 64-bit xxhash of their key.

Spark sorts the rows, writes them as Arrow IPC stream shards and distributes the files to every executor. All Python
workers on a host share one copy through the page cache, and a lookup reads only the pages it needs.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from fleetmeter.llm.batches import map_blocks
from fleetmeter.session import new_scratch_dir

# Must match the seed used by Spark's xxhash64.
_SEED = 42


@dataclass
class DigestArray:
    """Handle to a distributed lookup table, holding its shard file names.

    Setting ``digest_bits`` below 64 increases hash collisions but does not affect results.
    """

    files: list[str]
    digest_bits: int = 64

    @classmethod
    def distribute(
        cls, entries: DataFrame, shard_rows: int = 250_000, digest_bits: int = 64
    ) -> "DigestArray":
        """Index ``entries`` by the string column ``key``. The caller must ensure that they fit on local disk."""
        spark = entries.sparkSession
        output_dir = new_scratch_dir(entries.sparkSession, "digests")
        hashed_df = entries.selectExpr(
            f"shiftright(xxhash64(key), {64 - digest_bits}) AS digest", "*"
        )
        sorted_df = hashed_df.repartitionByRange(
            entries.count() // shard_rows + 1, "digest"
        ).sortWithinPartitions("digest")
        shards = map_blocks(sorted_df, _serialise, "shard binary", shard_rows)
        # The text writer leaves the bytes unchanged, and Arrow's end-of-stream marker precedes the appended newline.
        shards.selectExpr("CAST(shard AS string)").write.option(
            "maxRecordsPerFile", 1
        ).text(output_dir, "none")
        paths = spark.read.text(output_dir).inputFiles()
        for path in paths:
            spark.sparkContext.addFile(path)
        return cls([path.rpartition("/")[2] for path in paths], digest_bits)

    def lookup(self, keys: list[str], column: str) -> list[tuple[int, object]]:
        """Return the index in ``keys`` and the ``column`` value for each matching row. Call from within a task."""
        digests = np.array(
            [xxh64_intdigest(key.encode(), _SEED) for key in keys], np.uint64
        )
        digests = digests.view(np.int64) >> (64 - self.digest_bits)
        order = digests.argsort()
        digests = digests[order]
        lookup_keys = pa.array(keys, pa.string()).take(order)
        matches = []
        for shard in self._shards:
            shard_digests = shard["digest"].to_numpy()
            probes = np.arange(
                digests.searchsorted(shard_digests[0]),
                digests.searchsorted(shard_digests[-1], "right"),
            )
            slots = shard_digests.searchsorted(digests[probes])
            ends = shard_digests.searchsorted(digests[probes], "right")
            while (pending := slots < ends).any():
                probes = probes[pending]
                slots = slots[pending]
                ends = ends[pending]
                is_match = pc.equal(
                    shard["key"].take(slots), lookup_keys.take(probes)
                ).to_numpy(zero_copy_only=False)
                matches += zip(
                    order[probes[is_match]].tolist(),
                    shard[column].take(slots[is_match]).to_pylist(),
                )
                slots = slots + 1
        return matches

    @cached_property
    def _shards(self) -> list[pa.RecordBatch]:
        mapped_files = [pa.memory_map(SparkFiles.get(name)) for name in self.files]
        return [
            pa.ipc.open_stream(file).read_next_batch()
            for file in mapped_files
            if file.size()
        ]


def _serialise(rows: pa.RecordBatch) -> list[list[bytes]]:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return [[sink.getvalue().to_pybytes()]]
