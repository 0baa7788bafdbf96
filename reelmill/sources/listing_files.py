"""Read raw listing files with unknown encodings and line endings as ordered, decoded lines."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.folders import materialize, read_file, require_no_hidden_files
from reelmill.functions import charset
from reelmill.functions.expressions import build_aliased_columns
from reelmill.operators.joins import lookup_join
from reelmill.operators.numbering import number_rows, sort_into_blocks
from reelmill.operators.sizing import (
    is_small,
    repartition_small_input,
    materialize_for_join,
)
from reelmill.operators.stacking import create_small_dataframe, union_with_labels

# In a table, files above this size are chunked so that line splitting and decoding run in parallel.
LARGE_FILE_BYTES = 1 << 20
CHUNKS_PER_FILE = 128
# In a folder, files above this size are never fully loaded into memory.
WHOLE_FILE_BYTES = 16 << 20

_FILES_OPEN_AT_ONCE = 32
_EVIDENCE = ("line_count", "non_ascii_lines", "valid_lines")


@dataclass(frozen=True)
class Listing:
    """A listing's decoded lines, grouped into blocks for row numbering, and the encoding of each file."""

    lines: DataFrame
    encodings: DataFrame


def detect_file_encodings(files: DataFrame) -> DataFrame:
    """Return each file's encoding and detection statistics, given a table of ``file_id`` and binary ``content``."""
    return _build_encoding_report(
        _split_into_chunks(files).filter("chunk = 0"), "file_id"
    )


def decode_numbered_lines(files: DataFrame) -> DataFrame:
    """Decode a table of files into rows of ``file_id``, per-file ``line_no`` and ``line``."""
    lines = _decode_chunks(_split_into_chunks(files))
    return lines.selectExpr("file_id", "earlier_lines + place + 1 AS line_no", "line")


def read_listing_table(files: DataFrame) -> Listing:
    """Read a table of files in ``file_id`` order. Each chunk becomes a block in place, which avoids sorting text."""
    chunks = _split_into_chunks(repartition_small_input(files))
    lines = _decode_chunks(chunks.withColumn("block", F.struct("file_id", "chunk")))
    return Listing(
        lines.select("block", "line"),
        _build_encoding_report(chunks.filter("chunk = 0"), "file_id"),
    )


def read_listing_folder(spark: SparkSession, path: str) -> Listing:
    """Read an uncompressed file, or a folder of uncompressed files in path order.

    Files are read in parallel splits regardless of size or line ending. Splits are already ordered, so lines are
    shuffled only if there are too many files to broadcast their encodings. Hidden files, which Spark would skip,
    raise an error.
    """
    require_no_hidden_files(spark, path)
    text_df = spark.read.text(path, recursiveFileLookup=True)
    raw_line = charset.decode_latin1(F.col("value").cast("binary")).alias("raw")
    lines = text_df.select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        raw_line,
    )
    encoding_stats = _compute_file_encoding_stats(
        _list_file_paths(text_df), read_binary_files(spark, path), lines
    )
    files = number_rows(_with_encoding(encoding_stats), ["file_path"], "file_id")

    encodings = files.select("file_path", "file_id", "encoding")
    split_key = F.struct("file_id", "file_block_start")
    if is_small(encodings):
        blocks = lines.join(F.broadcast(encodings), "file_path").withColumn(
            "block", split_key
        )
    else:
        # One task reads each split sequentially, so this ID preserves line order within a split, even on retry.
        indexed_lines = lines.withColumn("place", F.monotonically_increasing_id())
        blocks = sort_into_blocks(
            lookup_join(indexed_lines, encodings, "file_path"), split_key, "place"
        )
    line = charset.decode(F.col("raw"), F.col("encoding")).alias("line")
    return Listing(
        blocks.select("block", line), _build_encoding_report(files, "file_path")
    )


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path``, ``modificationTime``, ``length`` and ``content`` of each non-empty file."""
    return spark.read.format("binaryFile").load(path, recursiveFileLookup=True)


def _list_file_paths(source_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every input file, including empty files, from Spark's file index."""
    spark = source_df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source_df._jdf.inputFiles()
    )
    paths = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(paths, spark).selectExpr(
        "regexp_replace(value, '^([^/]*):///', '$1:/') AS file_path"
    )


def _compute_file_encoding_stats(
    paths: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute encoding statistics per path, reading small files whole and large files line by line.

    The text source silently strips the byte order mark (BOM), so each large file's first bytes are read separately.
    """
    spark = files.sparkSession
    content = F.col("content")
    small_files = files.filter(F.col("length") <= WHOLE_FILE_BYTES).select(
        "_metadata.file_path",
        charset.has_byte_order_mark(content).alias("marked"),
        charset.split_raw_lines(charset.strip_byte_order_mark(content)).alias("lines"),
    )
    large_file_lines = lines.filter(F.col("file_size") > WHOLE_FILE_BYTES).selectExpr(
        "file_path", "array(raw) AS lines"
    )

    def detect_bom(file: Row) -> tuple[str, bool]:
        return (
            file.file_path,
            read_file(spark, file.path, len(charset.BYTE_ORDER_MARK))
            == charset.BYTE_ORDER_MARK,
        )

    large_files = (
        files.filter(F.col("length") > WHOLE_FILE_BYTES)
        .select("path", "_metadata.file_path")
        .collect()
    )
    with ThreadPoolExecutor(_FILES_OPEN_AT_ONCE) as pool:
        bom_flags = create_small_dataframe(
            spark,
            list(pool.map(detect_bom, large_files)),
            "file_path string, marked boolean",
        )
    partial_stats = {
        "listed": paths,
        "whole": _with_encoding_stats(small_files),
        "by line": _with_encoding_stats(large_file_lines),
        "start": bom_flags,
    }
    agg_exprs = {"marked": "any(marked) IS TRUE"} | {
        name: f"coalesce(sum({name}), 0)" for name in _EVIDENCE
    }
    return (
        union_with_labels(partial_stats, "seen")
        .groupBy("file_path")
        .agg(*build_aliased_columns(agg_exprs))
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into rows of raw ``lines``, indexed by ``chunk``, with file-level encoding and statistics.

    Small files produce a single chunk and are not shuffled.
    """
    content = F.col("content")
    file_contents = files.select(
        "file_id",
        (F.octet_length(content) > LARGE_FILE_BYTES).alias("large"),
        charset.has_byte_order_mark(content).alias("marked"),
        charset.strip_byte_order_mark(content).alias("content"),
    )
    whole_files = _with_encoding_stats(_with_lines(file_contents)).selectExpr(
        "*", "0 AS chunk", "0L AS earlier_lines"
    )
    if is_small(files):
        return _with_encoding(whole_files)
    large_file_chunks = _split_and_repartition(file_contents.filter("large"))
    return _with_encoding(
        whole_files.filter("NOT large")
        .select(*large_file_chunks.columns)
        .union(large_file_chunks)
    )


def _split_and_repartition(files: DataFrame) -> DataFrame:
    """Split large files into chunks, repartition them and aggregate their statistics per file.

    The task that reads a file only scans for line endings near the chunk boundaries.
    """
    chunk_expr = F.posexplode(
        charset.split_into_line_chunks(F.col("content"), CHUNKS_PER_FILE)
    ).alias("chunk", "content")
    repartitioned_df = files.select("file_id", "marked", chunk_expr).repartition(
        "file_id", "chunk"
    )
    chunks = materialize(_with_encoding_stats(_with_lines(repartitioned_df)))
    file_window = Window.partitionBy("file_id")
    file_stats = chunks.select(
        "file_id",
        "chunk",
        (
            F.sum("line_count").over(file_window.orderBy("chunk")) - F.col("line_count")
        ).alias("earlier_lines"),
        *(F.sum(name).over(file_window).alias(name) for name in _EVIDENCE),
    )
    return chunks.drop(*_EVIDENCE).join(
        materialize_for_join(file_stats), ["file_id", "chunk"], "left"
    )


def _with_lines(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lines", charset.split_raw_lines(F.col("content"))).drop(
        "content"
    )


def _with_encoding_stats(rows: DataFrame) -> DataFrame:
    line_arrays = (
        F.col("lines"),
        F.col("non_ascii"),
        F.filter("non_ascii", charset.is_non_ascii_utf8),
    )
    counts = {
        name: F.size(lines).cast("bigint")
        for name, lines in zip(_EVIDENCE, line_arrays)
    }
    return (
        rows.withColumn("non_ascii", F.filter("lines", charset.is_non_ascii))
        .withColumns(counts)
        .drop("non_ascii")
    )


def _with_encoding(files: DataFrame) -> DataFrame:
    stats_cols = map(F.col, ("marked", "non_ascii_lines", "valid_lines"))
    return files.withColumn("encoding", charset.detect_encoding(*stats_cols))


def _build_encoding_report(files: DataFrame, key: str) -> DataFrame:
    return files.selectExpr(
        key,
        "encoding",
        *_EVIDENCE,
        "try_divide(valid_lines, non_ascii_lines) AS valid_share",
    )


def _decode_chunks(chunks: DataFrame) -> DataFrame:
    # With a non-outer explode, Catalyst would infer a filter on the array and evaluate the line split twice.
    lines = chunks.select(
        "*", F.posexplode_outer("lines").alias("place", "raw")
    ).filter("raw IS NOT NULL")
    return lines.withColumn("line", charset.decode(F.col("raw"), F.col("encoding")))
