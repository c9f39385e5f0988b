"""Read text files as numbered lines, in parallel even within a single large file.

A path may be a file, a directory or a glob. File names are relative to that directory, or to the last directory
before the glob. A partition directory `file_name=NAME`, as produced by Spark's partitioned text writer, is read as a
single file NAME with its part files in order.

Spark skips files and directories whose names start with `_` or `.`. To prevent silent data loss, these hidden files
are rejected or reported, unless they are empty or are a writer's internal files.
"""

import re
from collections.abc import Callable
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
    zeroifnull,
)

from tasteloom.primitives.joins import broadcast_if_small
from tasteloom.session import checkpoint, scratch_table
from tasteloom.sources.files import Folder

# Staging directory for in-progress exports, and archive directory for replaced exports.
PENDING, SUPERSEDED = "_pending", "_superseded"

_METADATA_FOLDERS = frozenset({PENDING, SUPERSEDED, "_temporary", "_spark_metadata"})
_METADATA_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]*\.crc)$")
_HIDDEN_NAME_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_")
_SPLIT_KEYS = ["_path", "_split_start"]


class HiddenFilesError(ValueError):
    """Raised when an input directory contains hidden data files that Spark would skip."""


def read_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    with_seq: bool = False,
) -> DataFrame:
    """Read text files as `file_name`, 1-based `line_no`, and `line` or the columns that `parse` replaces it with.

    `with_seq` adds `seq`, the operators' ordering column, which numbers lines across all files in file name order.
    The files are read and parsed once. Line numbers are computed as the position within a split plus the line counts
    of preceding splits, so only the per-split counts need sorting.
    """
    depth, hidden_by_url = _list_data_files(spark, path)
    if hidden_urls := sorted(
        url for url, is_hidden in hidden_by_url.items() if is_hidden
    ):
        raise HiddenFilesError(
            f"{len(hidden_urls)} files have a name that Spark skips, such as {hidden_urls[0]}; rename them."
        )
    lines = scratch_table(parse(_scan_text_files(spark, path)))
    splits = _aggregate_splits(lines, depth)
    index_cols = [(col("_row") + col("_shift")).alias("line_no")]
    if with_seq:
        splits = splits.withColumn(
            "_seq_shift",
            _line_number_offset(
                Window.orderBy("file_name", length("_path"), *_SPLIT_KEYS)
            ),
        )
        index_cols.append((col("_row") + col("_seq_shift")).alias("seq"))
    splits = checkpoint(splits)
    joined = lines.join(
        broadcast_if_small(splits, splits.count(), row_bytes=512), _SPLIT_KEYS
    )
    return joined.select(
        "file_name",
        *index_cols,
        *(name for name in lines.columns if name not in (*_SPLIT_KEYS, "_row")),
    )


def report_files(
    spark: SparkSession, path: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `n_lines`, `n_bad` (lines for which `parse` sets `bad_line`) and `first_bad_line` per file in one pass.

    Empty files have 0 lines. Hidden files, which Spark skips, have null counts.
    """
    depth, hidden_by_url = _list_data_files(spark, path)
    listing = pa.table(
        {
            "url": pa.array(hidden_by_url, pa.string()),
            "hidden": pa.array(hidden_by_url.values(), pa.bool_()),
        }
    )
    files_df = spark.createDataFrame(listing).select(
        _file_name(col("url"), depth).alias("file_name"), "hidden"
    )
    first_bad_row = F.min(when(isnotnull("bad_line"), col("_row"))).alias("_first_bad")
    return (
        _aggregate_splits(
            parse(_scan_text_files(spark, path)),
            depth,
            count("bad_line").alias("n_bad"),
            first_bad_row,
        )
        .unionByName(files_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *(
                when(~bool_or("hidden"), zeroifnull(F.sum(name))).alias(name)
                for name in ("n_lines", "n_bad")
            ),
            F.min(col("_first_bad") + col("_shift")).alias("first_bad_line"),
        )
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame of `file_name` and `line` for the text files that land in `folder`.

    Hidden files are treated as still being written, and are read once renamed to a visible name.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    text_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    file_name = _file_name(col("_metadata.file_path"), Folder(spark, folder).depth())
    return text_df.select(file_name.alias("file_name"), _strip_trailing_cr())


def _list_data_files(spark: SparkSession, path: str) -> tuple[int, dict[str, bool]]:
    """Return the base directory's depth and a mapping from each data file's URL to whether it is hidden."""
    folder, hidden_by_url = Folder(spark, path), {}
    depth = folder.depth()
    for url, size in folder.list_files(_METADATA_FOLDERS):
        is_hidden = any(
            map(
                _HIDDEN_NAME_PATTERN.fullmatch,
                urlparse(url).path.split("/")[1 + depth :],
            )
        )
        if not is_hidden or (size and not _METADATA_FILE_PATTERN.search(url)):
            hidden_by_url[url] = is_hidden
    return depth, hidden_by_url


def _scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_split_start"),
        monotonically_increasing_id().alias("_row"),
        _strip_trailing_cr(),
    )


def _aggregate_splits(lines: DataFrame, depth: int, *aggregates: Column) -> DataFrame:
    """Return one row per input split, with the `_shift` offset that converts `_row` to a line number."""
    return (
        lines.groupBy(_SPLIT_KEYS)
        .agg(count("*").alias("n_lines"), F.max("_row").alias("_last_row"), *aggregates)
        .withColumn("file_name", _file_name(col("_path"), depth))
        .withColumn(
            "_shift",
            _line_number_offset(
                Window.partitionBy("file_name").orderBy(length("_path"), *_SPLIT_KEYS)
            ),
        )
    )


def _line_number_offset(split_window: WindowSpec) -> Column:
    return F.sum("n_lines").over(split_window) - col("_last_row")


def _strip_trailing_cr() -> Column:
    """Strip a trailing CR to support both LF and CRLF line endings. Other carriage returns are preserved."""
    return expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )


def _file_name(url: Column, depth: int) -> Column:
    def percent_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    relative_path = percent_decode(
        regexp_replace(url, f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/", "")
    )
    prefix, name = (
        regexp_extract(relative_path, "^((?:.*/)?)file_name=([^/]+)/[^/]+$", group)
        for group in (1, 2)
    )
    return when(name != "", concat(prefix, percent_decode(name))).otherwise(
        relative_path
    )
