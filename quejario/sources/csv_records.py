"""Split CSV files into records, reading either from storage or from the rows of a table.

Both readers return one row per record, with these columns:

- `file_id`, `file_name`, `size_bytes`: file metadata; the size is null if the file is missing.
- `header`: the file's column names; null if the file has no records.
- `record_no`: the 1-based position among the file's data records. Every file, even a missing one,
  also has a row 0 that represents its header.
- `text`: the raw record text.
- `unclosed`: whether the file ends inside a quoted field of this record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quejario.functions import csv
from quejario.operators.joins import skew_aware_join
from quejario.storage.parquet import write_table
from quejario.storage.scratch import create_scratch_folder, stage

RECORD_COLUMNS = (
    "file_id",
    "file_name",
    "size_bytes",
    "header",
    "record_no",
    "text",
    "unclosed",
)

# A block summary is under 64 bytes, so this many can be broadcast (500 TB at the usual block size).
_MAX_BROADCAST_BLOCKS = 4_000_000


def read_delivery_records(deliveries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split files stored as (file_id, file_name, content) rows into records in a single scan.

    The `passthrough_cols` of each file's row are copied to all of its records.
    """
    records = F.col("records")
    return (
        deliveries.withColumn("size_bytes", F.octet_length("content").cast("long"))
        .withColumn("records", csv.split_records(F.col("content")))
        .withColumns(
            {
                "header": csv.split_values(F.get(records, 0)),
                "last_no": F.array_size(records) - 1,
            }
        )
        .select("*", F.posexplode_outer(records).alias("index", "text"))
        .withColumns(
            {
                "record_no": F.coalesce("index", F.lit(0)).cast("long"),
                "unclosed": F.when(
                    F.col("index") == F.col("last_no"),
                    csv.has_unclosed_quote(F.col("text")),
                ).otherwise(False),
            }
        )
        .select(*RECORD_COLUMNS, *passthrough_cols)
    )


def read_csv_records(spark: SparkSession, source: str) -> DataFrame:
    """Read records from a CSV file, folder or glob, assigning file ids in path order."""
    headers, data = read_csv_headers_and_data(spark, source)
    headers = stage(headers, "csv-headers")
    file_metadata = headers.select("file_id", "file_name", "size_bytes", "header")
    return headers.unionByName(skew_aware_join(data, file_metadata, ["file_id"]))


def read_csv_headers_and_data(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    """Return the header rows (row 0 of each file), and the data rows without file metadata.

    Files of any size are read in parallel blocks of lines, even though quoted fields may span lines
    and blocks. A block's initial quote state is unknown, so its records are numbered for both
    states; one summary row per block then resolves the actual state. Only these summaries and the
    lines of multiline records are shuffled. Line breaks inside quotes are normalized to LF. Raises
    FileNotFoundError if `source` matches no files.
    """
    text_df, file_listing = _open(spark, source)
    # Whole lines rarely repeat, so dictionary encoding cannot shrink them; use a compression codec.
    lines = stage(_scan_quote_states(text_df), "csv-lines", compression="zstd")
    block_states = write_table(
        _resolve_block_states(lines, file_listing),
        create_scratch_folder(spark, "csv-blocks"),
    )
    can_broadcast = block_states.row_count <= _MAX_BROADCAST_BLOCKS
    blocks = F.broadcast(block_states.rows) if can_broadcast else block_states.rows

    may_be_header = (F.col("records_if_bare") <= 1) | (F.col("records_if_quoted") <= 1)
    first_records = _assemble_records(lines.where(may_be_header), blocks).where(
        F.col("record_no") == 0
    )
    file_sizes = (
        spark.read.format("binaryFile")
        .load(source)
        .select(F.input_file_name().alias("path"), F.col("length").alias("size_bytes"))
    )
    headers = (
        file_listing.join(file_sizes, "path", "left")
        .join(first_records, "file_id", "left")
        .withColumn("header", csv.split_values(F.col("text")))
        .fillna({"size_bytes": 0, "record_no": 0, "unclosed": False})
        .select(*RECORD_COLUMNS)
    )
    return headers, _assemble_records(lines, blocks).where(F.col("record_no") > 0)


def _open(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Return the source's lines and a numbered file listing, which also includes empty files."""
    try:
        text_df = spark.read.text(source)
        paths = sorted(text_df.inputFiles(), key=unquote)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        paths = []
    if not paths:
        raise FileNotFoundError(f"no source file at {source}")
    file_listing = {
        "file_id": range(1, len(paths) + 1),
        "file_name": [unquote(path.rpartition("/")[2]) for path in paths],
        "path": paths,
    }
    return text_df, spark.createDataFrame(pa.table(file_listing))


def _scan_quote_states(text_df: DataFrame) -> DataFrame:
    """Add each line's quote state and running record count for both possible block start states."""
    lines = text_df.select(
        F.xxhash64(F.input_file_name()).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        csv.has_unclosed_quote(F.col("value")).alias("opens"),
        csv.stays_quoted(F.col("value")).alias("stays"),
        csv.is_blank(F.col("value")).alias("blank"),
    )
    quote_states = _make_quote_tracker()(
        F.xxhash64("file", "block"), "opens", "stays", "blank"
    )
    return lines.withColumn("readings", quote_states).select(
        *lines.columns, "readings.*"
    )


def _make_quote_tracker() -> Callable[..., Column]:
    """Build an Arrow UDF that tracks the quote state across a task's lines in read order.

    A line ends quoted if it starts unquoted ("bare") and `opens`, or starts quoted and `stays`.
    Each line therefore resets the state to a fixed value, toggles it, or leaves it unchanged, so
    the current state is the last reset value with all later toggles applied. A window function
    could compute this too, but would shuffle and sort every line. Here only a block id and three
    flags per line leave the JVM.
    """
    field_names = [
        "quoted_if_bare",
        "records_if_bare",
        "quoted_if_quoted",
        "records_if_quoted",
    ]

    def scan_lines(initial_state, opens, stays, blank):
        starts_quoted, record_offset = initial_state
        opens = np.append(starts_quoted, opens)
        stays = np.append(starts_quoted, stays)
        toggle_parity = np.logical_xor.accumulate(opens & ~stays)
        last_reset_index = np.maximum.accumulate(
            np.arange(len(opens)) * (opens == stays)
        )
        quoted = (opens != toggle_parity)[last_reset_index] != toggle_parity
        record_counts = record_offset + np.cumsum(~quoted[:-1] & ~blank)
        return [quoted[:-1], record_counts], (quoted[-1], record_counts[-1])

    def track_quotes(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        current_block = None
        for batch in batches:
            block_ids, *flags = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            chunks = []
            for indices in np.split(
                np.arange(len(block_ids)), np.flatnonzero(np.diff(block_ids)) + 1
            ):
                if block_ids[indices[0]] != current_block:
                    current_block = block_ids[indices[0]]
                    unquoted_state = (False, 0)
                    quoted_state = (True, 0)
                if_unquoted, unquoted_state = scan_lines(
                    unquoted_state, *(flag[indices] for flag in flags)
                )
                if_quoted, quoted_state = scan_lines(
                    quoted_state, *(flag[indices] for flag in flags)
                )
                chunks.append(
                    pa.StructArray.from_arrays(if_unquoted + if_quoted, field_names)
                )
            yield pa.concat_arrays(chunks)

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in zip(field_names, ["boolean", "bigint"] * 2)
    )
    return F.arrow_udf(track_quotes, schema).asNondeterministic()


def _ends_quoted(starts_quoted_col: str) -> Column:
    return F.when(F.col(starts_quoted_col), F.col("stays")).otherwise(F.col("opens"))


def _resolved_value(prefix: str) -> Column:
    """Select `<prefix>_if_quoted` or `<prefix>_if_bare` based on the block's actual start state."""
    if_quoted = F.col(f"{prefix}_if_quoted")
    if_unquoted = F.col(f"{prefix}_if_bare")
    return F.when(F.col("block_quoted"), if_quoted).otherwise(if_unquoted)


def _resolve_block_states(lines: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and its record offset within the file.

    Like a single line, a block resets the quote state, toggles it, or leaves it unchanged.
    """
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens = F.col("opens")
    stays = F.col("stays")
    toggle_parity = F.col("flipped")
    last_reset = F.last(F.when(opens == stays, opens != toggle_parity), True).over(
        preceding_blocks
    )
    record_count = F.sum(_resolved_value("records"))
    file_ends_quoted = F.last(_ends_quoted("block_quoted")).over(all_blocks)
    return (
        lines.groupBy("file", "block")
        .agg(
            F.max_by(_ends_quoted("quoted_if_bare"), "line").alias("opens"),
            F.max_by(_ends_quoted("quoted_if_quoted"), "line").alias("stays"),
            F.max("records_if_bare").alias("records_if_bare"),
            F.max("records_if_quoted").alias("records_if_quoted"),
        )
        .withColumn(
            "flipped", F.count_if(opens & ~stays).over(preceding_blocks) % 2 == 1
        )
        .withColumn(
            "block_quoted", F.coalesce(last_reset, F.lit(False)) != toggle_parity
        )
        .select(
            "file",
            "block",
            "block_quoted",
            F.coalesce(record_count.over(preceding_blocks), F.lit(0)).alias(
                "records_before"
            ),
            F.when(file_ends_quoted, record_count.over(all_blocks) - 1).alias(
                "unclosed_no"
            ),
        )
        .join(file_listing.select(F.xxhash64("path").alias("file"), "file_id"), "file")
    )


def _assemble_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assemble lines into records, shuffling only the lines of multiline records.

    A record with an unclosed quote may span most of its file, so only its first line is returned.
    """
    quoted = _resolved_value("quoted")
    unclosed = F.col("unclosed")
    numbered_lines = (
        lines.join(blocks, ["file", "block"])
        .where(quoted | ~F.col("blank"))
        .withColumn(
            "record_no", F.col("records_before") + _resolved_value("records") - 1
        )
        .withColumn("unclosed", F.col("record_no").eqNullSafe(F.col("unclosed_no")))
        .where(~(unclosed & quoted))
    )
    is_multiline = quoted | F.col("opens")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    multiline_records = (
        numbered_lines.where(is_multiline)
        .groupBy("file_id", "record_no", "unclosed")
        .agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    )
    return (
        numbered_lines.where(~is_multiline)
        .select(*multiline_records.columns)
        .unionByName(multiline_records)
    )
