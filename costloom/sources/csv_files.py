"""Read CSV files as strings, resolving columns by name from each file's own header.

Spark applies one file's header to all files in a read. Uploads and exports may order columns
differently and omit optional ones, so each row is resolved against the header of its own file.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.errors import SourceError
from costloom.functions.columns import is_true
from costloom.operators.frames import create_literal_df
from costloom.operators.joins import broadcast_within_limit, estimate_size_bytes
from costloom.operators.lineage import checkpoint_with_metrics
from costloom.operators.ranking import add_row_number_by_range

Paths = str | list[str]

# Headers of files above this size are read individually. Smaller files are cheaper to scan fully in one job.
LARGE_FILE_BYTES = 8 * 1024 * 1024

_HEADER_BATCH_SIZE = 32

# RFC 4180 quoting: quotes are escaped by doubling.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "columnNameOfCorruptRecord": "uneven_record",
}

# Unlike the text reader, the CSV reader decodes any encoding. These options make it return whole lines.
_RAW_LINE_OPTIONS = {
    "schema": "line string",
    "sep": "\x1f",
    "quote": "",
    "multiLine": True,
}

_UNQUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_HEADER_TRIM_CHARS = ' "\N{BYTE ORDER MARK}'
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def _with_source_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "file_name": F.col("_metadata.file_path"),
            "row_id": F.monotonically_increasing_id(),
        }
    )


def _read_first_lines(spark: SparkSession, paths: Paths, encoding: str) -> DataFrame:
    """Return the first ``line`` of each non-empty file, without scanning the rest of large files."""

    def read_first_line(file_name: str) -> tuple[str, str | None]:
        path = _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file_name))
        row = spark.read.csv(path, encoding=encoding, **_RAW_LINE_OPTIONS).first()
        return file_name, row and row.line

    is_large = F.col("_metadata.file_size") > LARGE_FILE_BYTES
    lines_df = _with_source_metadata(
        spark.read.csv(paths, encoding=encoding, **_RAW_LINE_OPTIONS).filter(~is_large)
    )
    large_files = (
        spark.read.format("binaryFile")
        .load(paths)
        .filter(is_large)
        .select("_metadata.file_path")
        .collect()
    )
    with ThreadPoolExecutor(_HEADER_BATCH_SIZE) as pool:
        large_file_headers = list(
            pool.map(
                inheritable_thread_target(spark)(read_first_line),
                (name for (name,) in large_files),
            )
        )
    small_file_headers_df = lines_df.groupBy("file_name").agg(
        F.min_by("line", "row_id").alias("line")
    )
    return small_file_headers_df.unionByName(
        create_literal_df(
            spark, "file_name string, line string", large_file_headers
        ).dropna()
    )


def _position_in_header(names: Sequence[str]) -> Column:
    return F.coalesce(
        *(F.nullifzero(F.array_position("header", name.lower())) for name in names)
    ).cast("int")


def _has_surplus_cells() -> Column:
    """Flag rows with values beyond the last header column, e.g. due to an unquoted ``1,250.75``."""
    masked_record = F.regexp_replace("uneven_record", '"[^"]*"', "x")
    cell_count = (
        F.regexp_count(F.regexp_replace(masked_record, r"[,\s]+\z", ""), F.lit(",")) + 1
    )
    extra_cells = F.slice("cells", F.col("width") + 1, F.size("cells"))
    return is_true(cell_count > F.col("width")) | (
        F.size(F.array_compact(extra_cells)) > 0
    )


def read_csv(
    spark: SparkSession,
    paths: Paths,
    columns: Mapping[str, Sequence[str]],
    required: Collection[str] = (),
    encoding: str = "UTF-8",
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files, adding ``file_name``, ``row_id`` and a ``has_surplus_cells`` flag to each row.

    ``columns`` maps each output column to its header aliases. Matching is case-insensitive and
    ignores a byte-order mark. A column missing from a file is null, unless it is ``required``,
    in which case ``SourceError`` is raised before any data row is parsed.

    If ``line_breaks`` is true, quoted values may span lines, so each file is read by a single task
    and ``row_id`` increases within it. Otherwise, large files are split across tasks.
    """
    header = F.transform(
        F.split(F.lower("line"), _UNQUOTED_COMMA),
        lambda name: F.btrim(name, F.lit(_HEADER_TRIM_CHARS)),
    )
    positions = F.struct(
        [
            _position_in_header([column, *aliases]).alias(column)
            for column, aliases in columns.items()
        ]
    )
    headers_df = _read_first_lines(spark, paths, encoding).withColumn("header", header)
    files_missing_column = {
        name: F.when(F.isnull(f"at.{name}"), F.col("file_name")) for name in required
    }
    positions_df, metrics = checkpoint_with_metrics(
        headers_df.select(
            "file_name", F.size("header").alias("width"), positions.alias("at")
        ),
        width=F.max("width"),
        size=estimate_size_bytes(),
        **{
            f"files_without_{name}": F.count(files)
            for name, files in files_missing_column.items()
        },
        **{
            f"first_without_{name}": F.min(files)
            for name, files in files_missing_column.items()
        },
    )
    errors = [
        f"{count} without {' or '.join([*columns[name], name])}, first {metrics[f'first_without_{name}']}"
        for name in required
        if (count := metrics[f"files_without_{name}"])
    ]
    if errors:
        raise SourceError(
            f"Files lack required comma-separated headers: {'; '.join(errors)}"
        )

    cell_columns = [f"cell_{index}" for index in range(metrics["width"] or 1)]
    schema = ", ".join(
        f"{column} string" for column in [*cell_columns, "uneven_record"]
    )
    return (
        _with_source_metadata(
            spark.read.csv(
                paths,
                schema,
                header=True,
                encoding=encoding,
                multiLine=line_breaks,
                **_CSV_OPTIONS,
            )
        )
        .withColumn("cells", F.array(cell_columns))
        .join(broadcast_within_limit(positions_df, metrics["size"]), "file_name")
        .select(
            "file_name",
            "row_id",
            _has_surplus_cells().alias("has_surplus_cells"),
            *(
                F.element_at("cells", F.col(f"at.{name}")).alias(name)
                for name in columns
            ),
        )
    )


def read_lines(
    spark: SparkSession,
    paths: Paths,
    columns: Mapping[str, Sequence[str]],
    required: Collection[str] = (),
) -> DataFrame:
    """Read UTF-8 files with ``read_csv``, adding a sequential ``line_no`` across all files in path order."""
    df = read_csv(spark, paths, columns, required)
    return add_row_number_by_range(df, [], ["file_name", "row_id"], "line_no").drop(
        "row_id"
    )
