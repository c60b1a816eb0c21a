"""Parallel, lossless reader for CSV files of any size.

Spark's CSV reader supports either splittable input or multiline fields, and in multiline mode it
normalizes line endings. Files are therefore read as splittable text and parsed by ``csv_text``.

The quote state after a line depends only on that line and the preceding state. A first scan
summarises the state transition of each split, which determines every split's initial state. A
second scan can then assemble multiline records per split. Records end at LF, CRLF or CR, and
quoted text is preserved exactly.

Both scans must produce identical splits. Spark derives the split size from all files in a scan and
the cores currently available, so both scans use the same files and a pinned minimum split count.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from tallyhouse.errors import MissingColumnsError, UnreadableFileError, WarehouseError
from tallyhouse.functions.csv_text import (
    parse_csv_fields,
    ends_inside_quotes,
    split_line_into_records,
)
from tallyhouse.schemas import build_schema
from tallyhouse.session import create_small_dataframe

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"

_SPLIT_KEY = ["file", "split"]
_LINE_TEXT_EXPR = r"btrim(line, '\r')"
_SPLIT_START_SCHEMA = build_schema(
    {
        "file": StringType(),
        "split": LongType(),
        "length": LongType(),
        "_export": IntegerType(),
        "header": StringType(),
        "begins_inside": BooleanType(),
        "begun_in": LongType(),
    }
)

_SplitSummaries = Mapping[str, Sequence[Row]]


class _Export(NamedTuple):
    number: int
    label: str
    paths: list[str]
    files: list[str]


class _SplitStart(NamedTuple):
    """Parser state at the start of a split.

    ``header`` is set if the split contains its file's header. If the split starts mid-record,
    ``begun_in`` is the offset of the split where that record started.
    """

    file: str
    split: int
    length: int
    export: int
    header: str | None
    begins_inside: bool
    begun_in: int


class _Layout(NamedTuple):
    """Requested column positions and headers. If ``plain``, each non-header line is one record."""

    places: tuple[int, ...]
    headers: frozenset[str]
    plain: bool


def read_csv(
    spark: SparkSession, paths: list[str], columns: Sequence[str], label: str
) -> DataFrame:
    """Read the requested columns as non-null strings. ``label`` identifies the input in errors.

    Extra columns are ignored, and a duplicate header name resolves to its last occurrence. An empty
    file yields no records. Raises if a file is not valid UTF-8, ends inside a quoted field or is
    missing a requested column, or if headers differ between files.
    """
    records_df, errors = read_exports(spark, {label: paths}, columns)
    if errors:
        raise errors[0]
    return records_df.drop("_export")


def read_exports(
    spark: SparkSession, paths_by_label: Mapping[str, list[str]], columns: Sequence[str]
) -> tuple[DataFrame, dict[int, WarehouseError]]:
    """Read multiple exports as ``read_csv`` does. Exports with the same layout share a scan.

    Returns the records, with their zero-based export index in ``_export``, and the validation
    errors keyed by export index. Rejected exports contribute no records.
    """
    exports = [
        _Export(
            index,
            label,
            paths,
            sorted(map(_uri_to_path, spark.read.text(paths).inputFiles())),
        )
        for index, (label, paths) in enumerate(paths_by_label.items())
    ]
    summaries = (
        _summarise_splits(_read_lines(spark, exports), columns[0]) if exports else {}
    )
    exports_by_layout, errors = defaultdict(list), {}
    for export in exports:
        try:
            exports_by_layout[_infer_layout(export, summaries, columns)].append(export)
        except (UnreadableFileError, MissingColumnsError) as error:
            errors[export.number] = error

    def read_group(layout: _Layout, group: Sequence[_Export]) -> DataFrame:
        lines_df = _read_lines(spark, group)
        group_summaries = (
            summaries
            if layout.plain or group == exports
            else _summarise_splits(lines_df, columns[0])
        )
        starts = [
            start
            for export in group
            for start in _resolve_split_starts(export, group_summaries)
        ]
        return _parse_fields(
            lines_df,
            create_small_dataframe(spark, starts, _SPLIT_START_SCHEMA),
            layout,
            columns,
        )

    if not exports_by_layout:
        column_types = {
            **dict.fromkeys(columns, StringType()),
            "_export": IntegerType(),
        }
        return create_small_dataframe(spark, [], build_schema(column_types)), errors
    return (
        reduce(
            DataFrame.union,
            map(read_group, exports_by_layout, exports_by_layout.values()),
        ),
        errors,
    )


def _infer_layout(
    export: _Export, summaries: _SplitSummaries, columns: Sequence[str]
) -> _Layout:
    splits = [split for file in export.files for split in summaries[file]]
    headers = [
        start.header
        for start in _resolve_split_starts(export, summaries)
        if start.header
    ]
    is_plain = all(s.plain for s in splits) and sum(s.headings for s in splits) == len(
        headers
    )
    return _Layout(
        _resolve_column_positions(headers, columns, export.label),
        frozenset(headers),
        is_plain,
    )


def _parse_fields(
    lines_df: DataFrame, starts_df: DataFrame, layout: _Layout, columns: Sequence[str]
) -> DataFrame:
    """Parse lines into columns. ``starts_df`` is small, with one row per input split."""
    # Both branches produce the same records; the first avoids a shuffle.
    if layout.plain:
        records_df = (
            lines_df.join(
                F.broadcast(starts_df.where("header <> ''").select("file", "_export")),
                "file",
            )
            .selectExpr("_export", f"{_LINE_TEXT_EXPR} AS record")
            .where(~F.col("record").isin(sorted(layout.headers)))
        )
    else:
        records_df = _assemble_records(_with_quote_flags(lines_df), starts_df)
    positions = zip(columns, layout.places, strict=True)
    return (
        records_df.where("record <> ''")
        .select("_export", parse_csv_fields(F.col("record")).alias("fields"))
        .selectExpr(
            *(f"coalesce(get(fields, {i}), '') AS `{c}`" for c, i in positions),
            "_export",
        )
    )


def _summarise_splits(lines_df: DataFrame, header_token: str) -> _SplitSummaries:
    """Collect one summary row per split, by file. Every header must contain ``header_token``."""
    agg_exprs = (
        "count(1) AS lines",
        "min(number) FILTER (WHERE NOT is_valid_utf8(line)) - min(number) AS before_invalid",
        f"min_by({_LINE_TEXT_EXPR}, number) FILTER (WHERE {_LINE_TEXT_EXPR} <> '') AS first_text",
        rf"NOT bool_or(opens OR contains({_LINE_TEXT_EXPR}, '\r')) AS plain",
        "bool_or(closes) AS ever_closes",
        "max(number) FILTER (WHERE opens <> closes) AS last_set",
        "max_by(opens, number) FILTER (WHERE opens <> closes) AS set_inside",
        "collect_list(number) FILTER (WHERE opens AND closes) AS flips",
    )
    header_candidate_count = F.count_if(F.col("line").contains(header_token))
    odd_flips = F.expr(
        "size(filter(flips, number -> number > coalesce(last_set, -1))) % 2 = 1"
    )
    splits_df = (
        _with_quote_flags(lines_df)
        .groupBy(*_SPLIT_KEY, "length")
        .agg(header_candidate_count.alias("headings"), *map(F.expr, agg_exprs))
        .withColumn("flips", odd_flips)
    )
    summaries = {_uri_to_path(file): [] for file in lines_df.inputFiles()}
    for split in sorted(splits_df.collect()):
        summaries[_uri_to_path(split.file)].append(split)
    return summaries


def _read_lines(spark: SparkSession, exports: Sequence[_Export]) -> DataFrame:
    if spark.conf.get(_MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(_MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    paths = [path for export in exports for path in export.paths]
    return spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_length AS length",
        "value AS line",
    )


def _with_quote_flags(lines_df: DataFrame) -> DataFrame:
    """Add a line ID and flag whether each line ``opens`` a quoted field or ``closes`` an open one.

    A line with both flags toggles the quote state; a line with exactly one sets it.
    """
    line, quote = F.col("line"), F.lit('"')
    return lines_df.withColumns(
        {
            "number": F.monotonically_increasing_id(),
            "opens": ends_inside_quotes(line),
            "closes": line.contains(quote) & ~ends_inside_quotes(F.concat(quote, line)),
        }
    )


def _uri_to_path(uri: str) -> str:
    return urlsplit(uri).path


def _resolve_split_starts(
    export: _Export, summaries: _SplitSummaries
) -> Iterator[_SplitStart]:
    for file in export.files:
        label = export.label
        file_name = file.rpartition("/")[2]
        in_quotes = False
        record_start_split = 0
        line_offset = 0
        header_seen = False
        for split in summaries[file]:
            if split.before_invalid is not None:
                line_no = line_offset + split.before_invalid + 1
                raise UnreadableFileError(
                    f"{label}: line {line_no} of {file_name} is not valid UTF-8"
                )
            header = (
                None
                if header_seen or not split.first_text
                else split.first_text.split("\r")[0]
            )
            location = split.file, split.split, split.length
            yield _SplitStart(
                *location, export.number, header, in_quotes, record_start_split
            )
            if split.ever_closes or not in_quotes:
                record_start_split = split.split
            in_quotes = (
                in_quotes if split.set_inside is None else split.set_inside
            ) != split.flips
            line_offset = line_offset + split.lines
            header_seen = header_seen or bool(header)
        if in_quotes:
            raise UnreadableFileError(
                f"{label}: {file_name} ends inside a quoted field"
            )


def _resolve_column_positions(
    headers: Sequence[str], columns: Sequence[str], label: str
) -> tuple[int, ...]:
    """Return the index of each requested column in the header, which all files must share."""
    try:
        unique_headers = {
            tuple(next(csv.reader([header], strict=True))) for header in set(headers)
        }
    except csv.Error as error:
        raise UnreadableFileError(
            f"{label}: its header is not one line of CSV"
        ) from error
    if len(unique_headers) > 1:
        raise UnreadableFileError(f"{label}: its parts do not share one header")
    positions = {
        name: i
        for i, name in enumerate(unique_headers.pop() if unique_headers else columns)
    }
    if missing := [name for name in columns if name not in positions]:
        raise MissingColumnsError(label, missing)
    return tuple(positions[name] for name in columns)


def _assemble_records(lines_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Assemble lines into ``_export`` and ``record`` columns, excluding headers.

    The job fails if a split is missing from ``starts_df``.
    """
    split_error = F.raise_error(
        "the files or Spark's split settings changed while they were read"
    )
    split_window = Window.partitionBy(*_SPLIT_KEY)
    ordered_window = split_window.orderBy("number")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_text = F.expr(f"{_LINE_TEXT_EXPR} <> ''")
    odd_flips = F.col("odd_flips")
    is_header = F.col("header").isNotNull() & (
        F.count_if(has_text).over(running_window) == 1
    )
    # The last explicitly set quote state XOR the toggle parity at that line. XOR with the current
    # parity then gives the current state.
    base_state = F.last(
        F.expr("if(opens <> closes, opens <> odd_flips, NULL)"), True
    ).over(running_window)
    annotated_df = (
        lines_df.repartition(*_SPLIT_KEY)
        .join(F.broadcast(starts_df), [*_SPLIT_KEY, "length"], "left")
        .withColumn("begins_inside", F.coalesce("begins_inside", split_error))
        .withColumn(
            "odd_flips",
            F.count_if(F.expr("opens AND closes")).over(running_window) % 2 == 1,
        )
        .withColumn("inside", F.coalesce(base_state, "begins_inside") != odd_flips)
        .withColumn(
            "begins", ~F.coalesce(F.lag("inside").over(ordered_window), "begins_inside")
        )
        .withColumn("is_header", is_header)
        .withColumn(
            "line",
            F.expr(r"if(is_header, regexp_replace(line, '^\r*[^\r]*', ''), line)"),
        )
    )
    # Key each record by its starting split and the number of records that start after it there.
    records_started = F.count_if("begins").over(running_window)
    records_after = F.count_if("begins").over(split_window) - records_started
    multiline_df = (
        annotated_df.where("inside OR NOT begins")
        .withColumn(
            "begun_in",
            F.when(records_started > 0, F.col("split")).otherwise(F.col("begun_in")),
        )
        .withColumn("after", F.when(records_started > 0, records_after).otherwise(0))
        .groupBy("_export", "file", "begun_in", "after")
        .agg(F.sort_array(F.collect_list(F.struct("number", "line"))).alias("lines"))
        .select("_export", F.array_join("lines.line", "\n"))
    )
    assembled_df = (
        annotated_df.where("begins AND NOT inside")
        .select("_export", "line")
        .union(multiline_df)
    )
    return assembled_df.select(
        "_export", F.explode(split_line_into_records(F.col("line"))).alias("record")
    )
