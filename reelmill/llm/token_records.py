"""Store token ids as length-delimited binary records, with a separate offset index for random access.

A folder contains ``records/part-*.rec`` and the Parquet table ``index``. All numbers in a record are little-endian:

    uint64 payload length | uint32 masked CRC-32 of those 8 bytes | payload | uint32 masked CRC-32 of the payload
    payload: uint8 bytes per id (2 or 4) | uint8 doc_id presence flag | int64 doc_id | unsigned ids

Checksums are masked because a CRC detects fewer errors in data with embedded unmasked CRCs, such as a record file.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.folders import exists, materialize, qualify_path, write_parquet
from reelmill.llm.blocks import iter_block_slices, lengths_to_offsets
from reelmill.llm.corpus import doc_id, limit_arrow_batch_size, sanitized_text
from reelmill.llm.storage import resolve_filesystem
from reelmill.llm.tokenizing import TEXT_PER_BLOCK, broadcast_document_encoder
from reelmill.session import task_count

INDEX = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, size bigint"
# Adjacent records are fetched in a single read if they start in the same aligned chunk of this many bytes.
READ_BYTES = 1 << 20

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEAD = "<B?q"
# The constant that LevelDB and TFRecord files add to a rotated checksum.
_MASK_DELTA = 0xA282EAD8


def write_records(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write one record per row in ascending ``doc_id`` order.

    ``folder`` must not exist yet and must be accessible to all executors. Each task writes one temporary file and
    renames it on completion, so retries are idempotent. The index is written last and marks the folder as complete.

    Returns the index: ``doc_id``, ``start`` (the token count of all earlier records), ``n_tokens``, and the record's
    ``file``, ``offset`` and ``size``. A null or empty text is encoded as just ``end_id``. Null ids sort last. Rows with
    duplicate ids are all written, ordered by input partition, then text. Other columns are ignored, and empty input
    gives an empty index.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    limit_arrow_batch_size(spark)
    records_dir = f"{qualify_path(spark, folder)}/records"
    get_encoder = broadcast_document_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows]
            for batch in batches
            for rows in iter_block_slices(batch["text"], TEXT_PER_BLOCK)
        )
        if (first_block := next(blocks, None)) is None:
            return
        encode, (filesystem, path) = get_encoder(), resolve_filesystem(records_dir)
        name = f"part-{TaskContext.get().partitionId():08d}.rec"
        token_offset = 0
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for block in chain([first_block], blocks):
                ids = encode(block["text"])
                yield _append_records(file, name, token_offset, block["doc_id"], ids)
                token_offset += len(ids.values)
        filesystem.move(temp_path, f"{path}/{name}")

    # The input partition id lets range partitioning split a hot key without reading any text to sample the boundaries.
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("origin")]
    local_index = materialize(
        docs.select(doc_id(), sanitized_text(), F.spark_partition_id().alias("origin"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
        .mapInArrow(write_partition, INDEX)
    )
    return write_parquet(
        _add_global_offsets(local_index), f"{folder}/index", overwrite=False
    )


def _append_records(
    file: pa.NativeFile, name: str, token_offset: int, doc_ids: pa.Array, ids: pa.Array
) -> pa.RecordBatch:
    """Append records to a file that already contains ``token_offset`` tokens, and return their index rows."""
    bounds = ids.offsets.to_numpy().astype(np.int64)
    values = ids.values.to_numpy()
    records = [
        frame_record(serialize(key, values[a:b]))
        for key, (a, b) in zip(doc_ids.to_pylist(), pairwise(bounds))
    ]
    offsets = file.tell() + lengths_to_offsets(
        np.array([len(record) for record in records])
    )
    file.write(b"".join(records))
    columns = {
        "doc_id": doc_ids,
        "start": token_offset + bounds[:-1],
        "n_tokens": np.diff(bounds),
    }
    return pa.record_batch(
        {
            **columns,
            "file": [name] * len(records),
            "offset": offsets[:-1],
            "size": np.diff(offsets),
        }
    )


def _add_global_offsets(index: DataFrame) -> DataFrame:
    """Convert per-file ``start`` offsets to global ones. Collects and broadcasts one count per file (one per task)."""
    totals = (
        index.groupBy("file")
        .agg(F.sum("n_tokens").alias("tokens"))
        .toArrow()
        .sort_by("file")
    )
    offsets = pa.table(
        {
            "file": totals["file"],
            "before": lengths_to_offsets(totals["tokens"].to_numpy())[:-1],
        }
    )
    joined = index.join(
        F.broadcast(index.sparkSession.createDataFrame(offsets)), "file"
    )
    return joined.withColumn("start", F.col("start") + F.col("before")).select(
        *index.columns
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records in a folder with ``fetch_records``, in sequential chunks or shuffled by ``shuffle_seed``."""
    index = read_index(spark, folder)
    if shuffle_seed is None:
        chunk_id = F.expr(f"offset DIV {READ_BYTES}")
        ordered = index.repartition(
            task_count(spark), "file", chunk_id
        ).sortWithinPartitions("file", "offset")
    else:
        sort_key = F.xxhash64(F.lit(shuffle_seed), "start")
        ordered = index.repartitionByRange(
            task_count(spark), sort_key
        ).sortWithinPartitions(sort_key, "start")
    return fetch_records(ordered, folder)


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index rows, in order. A corrupt or truncated record raises an error.

    Returns the index's ``start`` and the record's ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    records_dir = f"{qualify_path(index.sparkSession, folder)}/records"
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(records_dir)
        for run in chain.from_iterable(map(_iter_contiguous_runs, batches)):
            bounds = lengths_to_offsets(run["size"].to_numpy())
            with filesystem.open_input_file(f"{path}/{run['file'][0]}") as file:
                data = memoryview(file.read_at(bounds[-1], run["offset"][0].as_py()))
            keys, ids = zip(
                *(deserialize(unframe_record(data[a:b])) for a, b in pairwise(bounds))
            )
            yield pa.record_batch(
                [keys, run["start"], [arr.astype("<u4").tobytes() for arr in ids]],
                schema=schema,
            )

    return index.select("start", "file", "offset", "size").mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _iter_contiguous_runs(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into runs of contiguous records that can each be fetched in a single read."""
    file_ids = index["file"].dictionary_encode().indices.to_numpy()
    offsets = index["offset"].to_numpy()
    sizes = index["size"].to_numpy()
    breaks = np.ones(len(index) + 1, bool)
    breaks[1:-1] = (
        (np.diff(file_ids) != 0)
        | (np.diff(offsets) != sizes[:-1])
        | (np.diff(offsets // READ_BYTES) != 0)
    )
    return (index[start:stop] for start, stop in pairwise(np.flatnonzero(breaks)))


def serialize(key: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return (
        struct.pack(_HEAD, width, key is not None, key or 0)
        + ids.astype(f"<u{width}").tobytes()
    )


def deserialize(payload: bytes) -> tuple[int | None, np.ndarray]:
    width, has_key, key = struct.unpack_from(_HEAD, payload)
    return key if has_key else None, np.frombuffer(
        payload[struct.calcsize(_HEAD) :], f"<u{width}"
    )


def frame_record(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    """Validate the length and both checksums of a single record, and return its payload."""
    header_size = _LENGTH_BYTES + _CHECKSUM_BYTES
    payload = record[header_size:-_CHECKSUM_BYTES]
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    if record[:header_size] != length + _masked_checksum(length):
        raise ValueError("a record is cut short or its length is damaged")
    if record[-_CHECKSUM_BYTES:] != _masked_checksum(payload):
        raise ValueError("a record's payload does not match its checksum")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )
