"""Readers and writers for landing folders, where producers deliver text files.

A delivery is either a single file such as `orders/monday.json`, or a folder of part files such as
`orders/file_name=monday.json/part-*`, which lets a large delivery be written in parallel. Both are read the same way.

An *archive* is a landing folder stored as a table, with one row per line: `file_name`, `line_no`, `landed_at` and
`line_text`.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from siftgate.functions.dates import in_period, utc_date
from siftgate.functions.sql import floor_div, literal, aliased
from siftgate.operators.joins import KEY_ROW_COUNT, count_rows_per_key, salted_join
from siftgate.schemas import LINE_POSITION, SOURCE_PATH
from siftgate.sources.scratch import (
    resolve_hadoop_path,
    materialize,
    create_scratch_folder,
)

LINES_PER_PART = 500_000

_FILE_PATH_COLUMN = "_metadata.file_path"
_IS_MULTIPART_FILE = f"(startswith(_metadata.file_name, 'part-') AND contains({_FILE_PATH_COLUMN}, '/file_name='))"


def build_lineage_columns(file_name: str, source_system: str) -> list[Column]:
    """Return the Bronze lineage columns: source file, ingestion timestamp and source system."""
    return aliased(
        _source_file=file_name,
        _ingestion_ts="current_timestamp()",
        _source_system=literal(source_system),
    )


def load_landing_files(
    reader: DataFrameReader, folder: str, extension: str
) -> DataFrame:
    """Load the deliveries with the given extension. Returns no rows if none match; raises if the folder is missing.

    `folder` may be a glob pattern, such as `landing/*/orders`.
    """
    try:
        return reader.load(f"{folder}/*.{extension}", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return reader.load(folder.partition("/*")[0], recursiveFileLookup=True).limit(0)


def read_lines(spark: SparkSession, folder: str, extension: str = "json") -> DataFrame:
    """Read every line in a landing folder as `line_text`, with the `file_name` and SOURCE_PATH of its delivery."""
    return _with_source_file(
        load_landing_files(spark.read.format("text"), folder, extension)
    )


def read_lines_after_header(
    spark: SparkSession, folder: str, extension: str
) -> DataFrame:
    """Like `read_lines`, but skip the first line of each file regardless of its content. Requires no shuffle."""
    lines = _read_lines_with_splits(spark, folder, extension)
    return lines.filter("split_start > 0 OR in_split > 1").drop(
        "file", "split_start", "in_split"
    )


def read_numbered_lines(
    spark: SparkSession, folder: str, extension: str = "json"
) -> DataFrame:
    """Like `read_lines`, but add each line's 1-based LINE_POSITION in its delivery. Files are read once, eagerly.

    A file may span several tasks, so lines are numbered per split and offset by the line count of preceding splits.
    """
    lines = materialize(_read_lines_with_splits(spark, folder, extension))
    part_number = (
        r"try_cast(regexp_extract(file, r'/part=(-?\d+)/[^/]*$', 1) AS bigint)"
    )
    running_total = f"sum({KEY_ROW_COUNT}) OVER (PARTITION BY {SOURCE_PATH} ORDER BY {part_number}, file, split_start)"
    split_offsets = count_rows_per_key(
        lines, [SOURCE_PATH, "file", "split_start"]
    ).selectExpr(
        "file",
        "split_start",
        KEY_ROW_COUNT,
        f"{running_total} - {KEY_ROW_COUNT} AS lines_before",
    )
    return salted_join(
        lines, materialize(split_offsets), ["file", "split_start"], "inner"
    ).selectExpr(
        "file_name",
        "line_text",
        SOURCE_PATH,
        f"lines_before + in_split AS {LINE_POSITION}",
    )


def read_lines_stream(
    spark: SparkSession,
    folder: str,
    extension: str = "json",
    max_bytes_per_batch: int = 256 * 2**30,
) -> DataFrame:
    """Streaming version of `read_lines`. Each file is processed once."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_bytes_per_batch,
        # The default would skip files that are copied in with an old modification time.
        maxFileAge="36500d",
    )
    return _with_source_file(reader.text(f"{folder}/*.{extension}"))


def filter_files_by_landing_time(
    archive: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return all lines of the archived files whose earliest `landed_at` is in [`start`, `end`)."""
    file_stats = materialize(
        archive.groupBy("file_name").agg(
            *aliased(_landed="min(landed_at)", _key_rows="count(*)")
        )
    )
    return salted_join(
        archive,
        file_stats,
        ["file_name"],
        "left_semi",
        in_period("_landed", start, end),
    )


def restore_files(
    archive: DataFrame,
    folder: str,
    header: str | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write archived files back to a landing folder so they can be replayed through the jobs that read it.

    Large files are written in parallel as part files. For files with a header line, pass `header` to prepend it
    to every part after the first.
    """
    lines = archive.select(
        "file_name",
        *aliased(part=floor_div("line_no", lines_per_part)),
        "line_no",
        "line_text",
    )
    partition_columns = ["file_name"]
    if header is not None:
        partition_columns.append("part")
        parts_needing_header = (
            lines.select(*partition_columns)
            .distinct()
            .select("*", *aliased(first_part="min(part) OVER (PARTITION BY file_name)"))
            .filter("part > first_part")
        )
        lines = lines.union(
            parts_needing_header.selectExpr(
                *partition_columns, f"part * {lines_per_part} - 1", literal(header)
            )
        )
    _write_lines(lines, folder, partition_columns)


def restore_by_date(
    archive: DataFrame, subfolder: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Restore each archived file to `<UTC landing date>/<subfolder>` under a new root folder, and return the root."""
    spark = archive.sparkSession
    staging_root = create_scratch_folder(spark)
    landing_root = create_scratch_folder(spark)
    landing_date = f"string({utc_date('min(landed_at)')})"
    file_stats = materialize(
        archive.groupBy("file_name").agg(
            *aliased(day=landing_date, _key_rows="count(*)")
        )
    )
    lines = archive.select("*", *aliased(part=floor_div("line_no", lines_per_part)))
    _write_lines(
        salted_join(lines, file_stats, ["file_name"], "inner"),
        staging_root,
        ["day", "file_name", "part"],
    )
    file_system, pattern = resolve_hadoop_path(spark, f"{staging_root}/day=*")
    for staged_path in (status.getPath() for status in file_system.globStatus(pattern)):
        _, target = resolve_hadoop_path(
            spark,
            f"{landing_root}/{staged_path.getName().removeprefix('day=')}/{subfolder}",
        )
        if not (
            file_system.mkdirs(target.getParent())
            and file_system.rename(staged_path, target)
        ):
            raise OSError(f"Could not deliver {target}.")
    return landing_root


def _write_lines(lines: DataFrame, folder: str, partition_columns: list[str]) -> None:
    (
        lines.repartition("file_name", "part")
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(folder)
    )


def _read_lines_with_splits(
    spark: SparkSession, folder: str, extension: str
) -> DataFrame:
    """Like `read_lines`, but add each line's `file`, `split_start` and row number within the split (`in_split`)."""

    @arrow_udf("bigint")
    def row_number_within_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A task reads its splits sequentially, so the lines of a split form a contiguous run of equal keys.
        last_key, last_row_number = 0, 0
        for batch in batches:
            keys = batch.to_numpy()
            indices = np.arange(len(batch))
            run_starts = np.maximum.accumulate(
                np.where(np.diff(keys, prepend=last_key), indices, -last_row_number)
            )
            row_numbers = indices - run_starts + 1
            last_key = keys[-1]
            last_row_number = row_numbers[-1]
            yield pa.array(row_numbers)

    text_df = load_landing_files(spark.read.format("text"), folder, extension)
    lines = _with_source_file(
        text_df, file=_FILE_PATH_COLUMN, split_start="_metadata.file_block_start"
    )
    return lines.withColumn(
        "in_split",
        row_number_within_split.asNondeterministic()(xxhash64("file", "split_start")),
    )


def _with_source_file(text_df: DataFrame, **extra_columns: str) -> DataFrame:
    # Paths are URL-encoded. A multipart folder name was also escaped as a partition value, so decode it twice.
    multipart_name = _url_decode_expr(
        f"substring_index(substring_index({_FILE_PATH_COLUMN}, '/file_name=', -1), '/', 1)",
        times=2,
    )
    single_file_name = _url_decode_expr("_metadata.file_name", times=1)
    parent_path = _url_decode_expr(
        f"substring_index({_FILE_PATH_COLUMN}, '/file_name=', 1)", times=1
    )
    path_column = {
        SOURCE_PATH: f"if({_IS_MULTIPART_FILE}, {parent_path} || '/' || file_name, {_url_decode_expr(_FILE_PATH_COLUMN, times=1)})"
    }
    return text_df.select(
        "value",
        "_metadata",
        *aliased(
            file_name=f"if({_IS_MULTIPART_FILE}, {multipart_name}, {single_file_name})"
        ),
    ).select(
        "file_name",
        *aliased(line_text="make_valid_utf8(value)", **path_column, **extra_columns),
    )


def _url_decode_expr(expr: str, times: int) -> str:
    decoded = expr
    for _ in range(times):
        decoded = f"url_decode(replace({decoded}, '+', '%2B'))"
    return f"if(contains({expr}, '%'), {decoded}, {expr})"
