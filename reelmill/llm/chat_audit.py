"""Compute counts and digests of formatted conversations for reconciliation against their source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.llm.chat import parse_turns, extract_loss_text
from reelmill.llm.corpus import limit_arrow_batch_size

_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_ROWS_PER_BATCH = 10_000


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` and ``branch`` of ``format_conversations`` output, using only its text and mask.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for all ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` cover the text in the loss spans. Hashing is order-dependent, so the parts of a multipart
    conversation are streamed through a single task one at a time. Single-part conversations need no shuffle.
    """
    limit_arrow_batch_size(formatted_df.sparkSession)
    key_cols = ["conv_id", "branch"]
    text = F.col("formatted")
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = formatted_df.withColumn("turns", parse_turns(text)).select(
        *key_cols,
        "part",
        "parts",
        F.size("turns").alias("n_turns"),
        F.array_join(serialized_turns, "").cast("binary").alias("turns"),
        extract_loss_text(text, F.col("loss_spans")).alias("trained"),
        F.length(text).alias("characters"),
    )
    schema = StructType(
        [*parts_df.select(*key_cols).schema, *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            (*key, *_compute_digest(parts))
            for key, parts in groupby(rows, itemgetter(*key_cols))
        )
        while chunk := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    single_part_df = parts_df.where("parts = 1")
    multipart_df = (
        parts_df.where("parts > 1")
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "part")
    )
    return single_part_df.mapInArrow(compute_digests, schema).union(
        multipart_df.mapInArrow(compute_digests, schema)
    )


def _compute_digest(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["trained"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["trained"])
        formatted_chars += part["characters"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
