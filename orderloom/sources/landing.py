"""Write, stream and parse CSV files in the landing folder. Each file has its own header."""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.csv import (
    first_line,
    has_unclosed_quote,
    split_fields,
    split_lines,
)
from orderloom.sources.datasets import LANDING_FILES, read_tables
from orderloom.sources.streams import GLOB_CHARACTERS, file_stream
from orderloom.storage.files import list_names, make_folder
from orderloom.storage.scratch import materialize, new_scratch_path

# Broadcast headers or file names up to this size; above it, use a shuffle hash join.
MAX_BROADCAST_BYTES = 64 * 2**20

# Glob patterns for file names that a stream can read, and for those it cannot read or skips.
# Globs cannot repeat a character class, so the first pattern nests one alternative per character.
_MAX_NAME_LENGTH = 255
_INCLUDED_NAMES_GLOB = (
    f"{{,[!:{GLOB_CHARACTERS}]" * _MAX_NAME_LENGTH + "}" * _MAX_NAME_LENGTH
)
_IGNORED_NAMES_GLOB = (
    f"{{[._]*,*._COPYING_,*[:{GLOB_CHARACTERS}]*,{'?' * _MAX_NAME_LENGTH}?*}}"
)

# File names that are invalid, or that a stream would not read as text, are URL-encoded on write.
_ENCODED_PREFIX = "encoded~"
_UNSAFE_NAME_PATTERNS = (
    rf"\A(?:[._]|{_ENCODED_PREFIX}|\z)",
    rf"[/:\x00{GLOB_CHARACTERS}]",
    r"\.(?:_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z",
)


def land_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` into ``folder`` under its ``file_name``, from the executors.

    Each file is written to a temporary path and renamed once complete. Task retries are idempotent.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_system, root = FileSystem.from_uri(batch["folder"][0].as_py())
            for name, content in zip(batch["name"], batch["content"]):
                temp_path = f"{root}/.{uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name.as_py()}")
            yield batch.select(["name"])

    name = F.col("file_name")
    escaped = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    encoded = F.concat(
        F.lit(_ENCODED_PREFIX), F.replace(escaped, F.lit("."), F.lit("%2E"))
    )
    output_df = files.select(
        _to_arrow_uri(F.lit(make_folder(files.sparkSession, folder))).alias("folder"),
        F.when(name.rlike("|".join(_UNSAFE_NAME_PATTERNS)), encoded)
        .otherwise(name)
        .alias("name"),
        "content",
    )
    output_df.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write all landing files from ``data_dir`` to a new scratch folder and return its path."""
    folder = new_scratch_path(spark, "landing")
    land_files(read_tables(spark, data_dir, LANDING_FILES), folder)
    return folder


def list_ignored_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files in ``folder`` that ``stream_lines`` skips because of their names."""
    return sorted(list_names(spark, folder, _IGNORED_NAMES_GLOB))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each non-empty ``line`` of incoming files with its ``file_name`` and ``block`` offset.

    A block is the file split read by one task. Only the first contains the header, and a stream
    cannot number or join its rows without unbounded state. Store the lines as Parquet, which
    preserves their order, before calling ``get_block_headers`` and ``parse_stored_lines``.
    """
    text_df = file_stream(spark, folder).text(
        folder, lineSep="\n", pathGlobFilter=_INCLUDED_NAMES_GLOB
    )
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.regexp_replace(value, r"\r\z", "")).otherwise(
        value
    )
    return text_df.filter(~value.isin("", "\r")).select(
        _landed_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        line.alias("line"),
    )


def exclude_files(lines_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines whose ``file_name`` is not in the stored table ``files``.

    Uses a broadcast or shuffle hash join, as a sort-merge join would reorder lines within a block.
    """
    (n_bytes,) = files.agg(
        F.zeroifnull(F.sum(F.octet_length("file_name") * 2 + 100))
    ).first()
    return lines_df.join(_with_join_hint(files, n_bytes), "file_name", "anti")


def get_block_headers(lines_df: DataFrame) -> DataFrame:
    """Return the file's ``header`` and the header's position for each block of stored lines."""
    positioned_line = F.struct(_line_position().alias("place"), "line")
    block_first_df = lines_df.groupBy("file_name", "block").agg(
        F.min(positioned_line).alias("first")
    )
    file_first_df = block_first_df.withColumn(
        "first", F.min("first").over(Window.partitionBy("file_name"))
    )
    header = split_fields(F.col("first.line")).alias("header")
    position = F.col("first.place")
    # In memory, an array of column names takes about three times the size of its text.
    row_bytes = F.octet_length("file_name") + F.octet_length("first.line") * 3 + 200
    observation = Observation()
    observed_df = file_first_df.observe(
        observation, F.zeroifnull(F.sum(row_bytes)).alias("bytes")
    )
    headers_df = materialize(
        observed_df.select("file_name", "block", header, position), "headers"
    )
    return _with_join_hint(headers_df, observation.get["bytes"])


def parse_stored_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse stored lines, batch or streaming, into records (see ``operators.rescue``)."""
    joined_df = lines_df.withColumn("own_place", _line_position()).join(
        headers_df, ["file_name", "block"]
    )
    return _parse_lines(
        joined_df.filter("own_place != place").select("file_name", "header", "line")
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse a stored table of files, with ``file_name`` and ``content`` columns, into records."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    # Text compresses so well that a table too small to be split can still be slow to parse.
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism, "file_name")
    return _parse_lines(_explode_data_lines(files))


def file_header() -> Column:
    """Extract the column names from a file's ``content``, or an empty array if it has no lines."""
    column_names = split_fields(first_line(F.col("content")))
    return F.coalesce(column_names, F.array().cast("array<string>"))


def _with_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    return df.hint("broadcast" if n_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash")


def _explode_data_lines(files: DataFrame) -> DataFrame:
    lines_df = files.select("file_name", split_lines(F.col("content")).alias("lines"))
    with_header_df = lines_df.withColumn("header", split_fields(F.get("lines", 0)))
    data_lines = F.slice("lines", 2, F.size("lines"))
    return with_header_df.select(
        "file_name", "header", F.explode(data_lines).alias("line")
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    is_well_formed = ~has_unclosed_quote(F.col("line")) & (
        F.size("fields") == F.size("header")
    )
    parsed_df = lines_df.withColumn("fields", split_fields(F.col("line")))
    return parsed_df.withColumn("fields", F.when(is_well_formed, F.col("fields")))


def _line_position() -> Column:
    """Return a sort key that orders stored lines as they appeared in the source file."""
    return F.struct("block", "_metadata.file_name", "_metadata.row_index")


def _landed_file_name() -> Column:
    """Return the original name of a row's source file, which Spark reports URI-encoded."""
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    original_name = F.try_url_decode(F.substr(name, F.lit(len(_ENCODED_PREFIX) + 1)))
    return F.coalesce(F.when(name.startswith(_ENCODED_PREFIX), original_name), name)


def _to_arrow_uri(uri: Column) -> Column:
    """Convert a Hadoop URI to the scheme that Arrow file systems expect."""
    return F.replace(uri, F.lit("s3a://"), F.lit("s3://"))
