"""Write sequences to flat binary shards in their final training order.

Sequences have a fixed byte size, so the shard and offset of a slot (a position in that order) are found by division.
A trainer reads the shards sequentially and only needs a slot number to resume.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from zstandard import ZstdCompressor, ZstdDecompressor

from forecourt.llm.permutation import FeistelPermutation

_MANIFEST = "manifest.json"
_INDEX = pa.schema(
    dict.fromkeys(
        ["sequence_id", "slot", "shard", "byte_offset", "n_tokens", "crc32"], pa.int64()
    )
)


@dataclass(frozen=True)
class ShardLayout:
    """Shard format: ``sequence_length`` little-endian ids of ``id_bytes`` each per sequence, padded with ``pad_id``."""

    sequence_length: int = 2048
    id_bytes: int = 4
    pad_id: int = 0
    sequences_per_shard: int = 8192

    @property
    def stride(self) -> int:
        """Size of one padded sequence in bytes."""
        return self.sequence_length * self.id_bytes


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def _write_shard(
    folder: str,
    layout: ShardLayout,
    shard: int,
    total_sequences: int,
    pieces: Iterable[dict],
) -> pa.RecordBatch:
    """Stream one shard's pieces, sorted by slot and offset, to its file and return its index rows.

    Data is written to a temporary file that is renamed on completion. Every attempt writes the same bytes, so the
    write is idempotent under task retries and speculative execution.
    """
    filesystem, root = FileSystem.from_uri(folder)
    temp_path = f"{root}/.{shard_name(shard)}.{uuid4().hex}"
    padding = layout.pad_id.to_bytes(layout.id_bytes, "little")
    index = []
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for slot, slot_pieces in groupby(pieces, itemgetter("slot")):
            sequence = b""
            for piece, _duplicates in groupby(filter(itemgetter("ids"), slot_pieces)):
                if (
                    piece["offset"] * layout.id_bytes != len(sequence)
                    or len(sequence + piece["ids"]) > layout.stride
                ):
                    raise ValueError(
                        f"The pieces of sequence {piece['sequence_id']} overlap, leave a gap or overflow."
                    )
                sequence += piece["ids"]
            n_tokens = len(sequence) // layout.id_bytes
            sequence += padding * (layout.sequence_length - n_tokens)
            file.write(sequence)
            index.append(
                (
                    piece["sequence_id"],
                    slot,
                    shard,
                    len(index) * layout.stride,
                    n_tokens,
                    crc32(sequence),
                )
            )
    if len(index) != min(
        layout.sequences_per_shard, total_sequences - shard * layout.sequences_per_shard
    ):
        raise ValueError(
            f"Shard {shard} lacks sequences; their ids must be gapless from 0."
        )
    filesystem.move(temp_path, f"{root}/{shard_name(shard)}")
    return pa.record_batch([list(column) for column in zip(*index)], schema=_INDEX)


def write_shards(
    pieces: DataFrame,
    folder: str,
    key: str,
    layout: ShardLayout,
    max_partitions: int = 65_536,
) -> DataFrame:
    """Shuffle sequences with ``key`` as the seed, write shards to a shared ``folder`` and return the stored index.

    ``pieces`` must have ``sequence_id`` (contiguous from 0), ``offset`` and ``ids``, as produced by ``pack_pieces``
    and ``concatenate_documents``; other columns are ignored. The index has one row per sequence: ``sequence_id``,
    ``slot``, ``shard``, ``byte_offset``, ``n_tokens`` before padding and the ``crc32`` of the padded bytes.

    Pieces with a null sequence id or offset are dropped, null ``ids`` are treated as empty, and identical pieces are
    deduplicated. Any other overlap or gap raises an error. Empty input produces a manifest with no shards.

    Slots are range-partitioned on shard boundaries into at most ``max_partitions`` partitions, because a shuffle cannot
    scale to one partition for each of a large corpus's millions of shards. The files do not depend on this setting.

    The manifest is written last. A folder that already has one raises ``FileExistsError``; any other can be rewritten.
    """
    spark = pieces.sparkSession
    filesystem, root = FileSystem.from_uri(folder)
    if filesystem.get_file_info(f"{root}/{_MANIFEST}").type != FileType.NotFound:
        raise FileExistsError(f"{folder} already holds finished shards.")
    filesystem.create_dir(root)
    valid_pieces = pieces.selectExpr(
        "bigint(sequence_id)", "bigint(offset)", "coalesce(ids, X'') AS ids"
    ).dropna()
    total_sequences = valid_pieces.agg(
        F.coalesce(F.max("sequence_id") + 1, F.lit(0))
    ).first()[0]
    permutation = FeistelPermutation(total_sequences, key)

    def assign_slots_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The shuffle codec only finds repeats and barely compresses token ids. Zstd exploits their skewed frequencies.
        compressor = ZstdCompressor()
        for batch in batches:
            slots = pa.array(permutation.forward(batch["sequence_id"].to_numpy()))
            ids = pa.array(
                [compressor.compress(ids.as_py()) for ids in batch["ids"]], pa.binary()
            )
            yield batch.set_column(2, "ids", ids).append_column("slot", slots)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = ZstdDecompressor().decompress
        rows = (
            row | {"ids": decompress(row["ids"])}
            for batch in batches
            for row in batch.to_pylist()
        )
        for shard, shard_rows in groupby(
            rows, lambda row: row["slot"] // layout.sequences_per_shard
        ):
            yield _write_shard(folder, layout, shard, total_sequences, shard_rows)

    # Slots are contiguous, so the range boundaries are known without sampling and the partitions are balanced.
    shards_per_partition = -(
        -max(total_sequences, 1) // (layout.sequences_per_shard * max_partitions)
    )
    slots_per_partition = shards_per_partition * layout.sequences_per_shard
    n_partitions = -(-max(total_sequences, 1) // slots_per_partition)
    index_name = f"index-{uuid4().hex}"
    index = (
        valid_pieces.mapInArrow(
            assign_slots_and_compress,
            "sequence_id long, offset long, ids binary, slot long",
        )
        .repartitionById(n_partitions, F.expr(f"int(slot div {slots_per_partition})"))
        .sortWithinPartitions("slot", "offset")
        .mapInArrow(write_partition, from_arrow_schema(_INDEX))
    )
    index.write.parquet(f"{folder}/{index_name}")
    temp_path = f"{root}/.{_MANIFEST}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(
            json.dumps(
                {
                    "sequences": total_sequences,
                    "key": key,
                    "index": index_name,
                    "layout": asdict(layout),
                }
            ).encode()
        )
    filesystem.move(temp_path, f"{root}/{_MANIFEST}")
    return spark.read.schema(index.schema).parquet(f"{folder}/{index_name}")


def read_in_order(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences from a completed shard folder in training order, starting at ``first_slot``."""
    filesystem, root = FileSystem.from_uri(folder)
    with filesystem.open_input_stream(f"{root}/{_MANIFEST}") as file:
        manifest = json.load(file)
    layout = ShardLayout(**manifest["layout"])
    slot = first_slot
    while slot < manifest["sequences"]:
        shard, row = divmod(slot, layout.sequences_per_shard)
        end = min((shard + 1) * layout.sequences_per_shard, manifest["sequences"])
        with filesystem.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(row * layout.stride)
            for _ in range(slot, end):
                yield np.frombuffer(
                    file.read(layout.stride),
                    f"<u{layout.id_bytes}",
                    layout.sequence_length,
                )
        slot = end
