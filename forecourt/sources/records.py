"""Split CSV files of any size into numbered records in parallel.

A line break only ends a record outside quotes, so record boundaries depend on all preceding text. The first pass
therefore evaluates each file split for both initial quote states: starting outside quotes and starting inside them.
One summary row per split then determines the actual state and the number of preceding records. The second pass
assembles lines into records within each partition, so only the few records that span splits are shuffled.
"""

import csv
import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.records import QUOTED_TEXT
from forecourt.sources import files

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENDS_INSIDE_QUOTE = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
_HEADER = re.compile(
    r'[\r\n]*+((?:(?:"(?:[^"\r]|"")*+"?)?+[^,\r\n]*+,?)*+)(\r\n?|\n|\Z)'
)
_SPLIT_KEY = ("file_name", "start", "length")
_SPLIT_SUMMARY_SCHEMA = "file_name string, start long, length long, open_at_end array<int>, records array<long>"
_RECORD_FRAGMENT_SCHEMA = (
    "line_id long, file_name string, header int, start long, line string, whole boolean"
)


class Header(NamedTuple):
    """A file's first non-blank record and its line ending."""

    text: str
    ending: str

    @property
    def names(self) -> list[str]:
        """The field names, stripped of surrounding whitespace."""
        return [name.strip() for name in next(csv.reader([self.text]))]


def _read_header(spark: SparkSession, uri: str, size: int = 4096) -> Header:
    first_bytes = files.read_first_bytes(spark, uri, size)
    text = first_bytes.decode("utf-8-sig", errors="replace")
    match = _HEADER.match(text)
    if match.end() == len(text) and len(first_bytes) == size:
        return _read_header(spark, uri, 16 * size)
    return Header(match[1], match[2] or "\n")


def read_headers(spark: SparkSession, path: str) -> dict[str, Header]:
    """Return the header of each non-blank file at or under ``path``, keyed and sorted by file URI."""
    files_df = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    ).select("_metadata.file_path")
    uris = sorted(row.file_path for row in files_df.collect())
    with ThreadPoolExecutor() as pool:
        return {
            uri: header
            for uri, header in zip(uris, pool.map(partial(_read_header, spark), uris))
            if header.text
        }


def _read_lines(
    spark: SparkSession, path: str, uris: list[str], separator: str, quotable: bool
) -> DataFrame:
    """Read lines with split keys. ``outside``/``inside`` is 1 if a line starting in that state ends inside quotes."""
    text = F.col("value")

    def ends_inside_quotes(line: Column, default_state: int) -> Column:
        end_state = F.when(
            text.contains('"'), line.rlike(_ENDS_INSIDE_QUOTE).cast("int")
        ).otherwise(default_state)
        return end_state if quotable else F.lit(0)

    lines = spark.read.text(path, lineSep=separator, recursiveFileLookup=True)
    split_cols = [
        f"_metadata.file_{name}" for name in ("path", "block_start", "block_length")
    ]
    return (
        lines.filter(F.col("_metadata.file_path").isin(uris))
        .select(
            *split_cols,
            F.lit(separator),
            text,
            ends_inside_quotes(text, 0),
            ends_inside_quotes(F.concat(F.lit('"'), text), 1),
        )
        .toDF(*_SPLIT_KEY, "separator", "line", "outside", "inside")
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group a task's Arrow batches by file split, since one task may read several splits in sequence."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file_name", "start")
            )
        )
        return (
            batch[start:end]
            for start, end in pairwise(
                [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
            )
        )

    chunks = (chunk for batch in batches for chunk in slice_by_split(batch))
    return groupby(
        chunks, lambda chunk: tuple(chunk[name][0].as_py() for name in _SPLIT_KEY)
    )


def _compute_quote_states(lines: pa.RecordBatch, initial_state: int) -> np.ndarray:
    """Return the quote state after each line: 1 inside quotes, 0 outside.

    A line with equal ``outside`` and ``inside`` values resets the state regardless of earlier lines. After a reset,
    the state toggles on every line whose ``outside`` value is 1.
    """
    outside = lines["outside"].to_numpy()
    inside = lines["inside"].to_numpy()
    toggles = np.cumsum(outside)
    return (
        toggles
        - np.maximum.accumulate(
            np.where(outside == inside, toggles - outside, -initial_state)
        )
    ) % 2


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, split_batches in _group_by_split(batches):
        in_quotes = np.array([0, 1], np.int32)
        record_counts = np.zeros(2, np.int64)
        for lines in split_batches:
            for case in (0, 1):
                states = _compute_quote_states(lines, in_quotes[case])
                in_quotes[case], record_counts[case] = states[-1], record_counts[
                    case
                ] + np.count_nonzero(states == 0)
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_SPLIT_KEY, split), open_at_end=in_quotes, records=record_counts)]
        )


def _resolve_split_boundaries(lines: DataFrame) -> dict[tuple, tuple[int, int, int]]:
    """Map each split to whether it starts mid-record, whether it ends mid-record, and its first record ID.

    This collects one row per split to the driver, which is fewer than a million rows for 100 TB of input.
    """
    summaries = sorted(
        lines.drop("line")
        .mapInArrow(_summarise_splits, _SPLIT_SUMMARY_SCHEMA)
        .collect()
    )
    boundaries, in_quotes, next_id = {}, 0, 1
    for split, next_split in pairwise([*summaries, None]):
        ends_in_quotes = split.open_at_end[in_quotes]
        ends_mid_record = (
            ends_in_quotes
            if next_split and next_split.file_name == split.file_name
            else 0
        )
        boundaries[split[: len(_SPLIT_KEY)]] = (in_quotes, ends_mid_record, next_id)
        in_quotes, next_id = (
            ends_mid_record,
            next_id + split.records[in_quotes] + ends_in_quotes - ends_mid_record,
        )
    return boundaries


def _assemble_records(
    plan: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble each split's lines into records. ``whole`` is false for fragments of records that span splits."""
    boundaries, header_index_by_uri = plan.value

    def build_record_batch(texts: pa.Array, ends_in_split: bool) -> pa.RecordBatch:
        ids = np.arange(len(texts)) + next_id
        is_complete = ((ids != first_id) | (not starts_mid_record)) & ends_in_split
        split_metadata = [
            split[0],
            pa.scalar(header_index_by_uri[split[0]], pa.int32()),
            split[1],
        ]
        columns = [
            ids,
            *(pa.repeat(value, len(ids)) for value in split_metadata),
            texts,
            is_complete,
        ]
        return pa.record_batch(
            columns, names=["line_id", "file_name", "header", "start", "line", "whole"]
        )

    for split, split_batches in _group_by_split(batches):
        if split not in boundaries:
            raise RuntimeError(
                f"{split[0]} changed, or was split anew; spark.sql.files.minPartitionNum fixes the splits."
            )
        starts_mid_record, ends_mid_record, first_id = boundaries[split]
        in_quotes, next_id, pending = starts_mid_record, first_id, []
        for lines in split_batches:
            states = _compute_quote_states(lines, in_quotes)
            texts = pa.concat_arrays([*pending, lines["line"]])
            ends = np.flatnonzero(states == 0) + 1 + len(pending)
            joined = pc.binary_join(
                pa.ListArray.from_arrays(np.r_[0, ends, len(texts)], texts),
                lines["separator"][0],
            )
            yield build_record_batch(joined[:-1], True)
            in_quotes, next_id, pending = (
                states[-1],
                next_id + len(ends),
                [joined[-1:]] * states[-1],
            )
        if pending:
            yield build_record_batch(pending[0], not ends_mid_record)


def read_records(
    spark: SparkSession, path: str, hard_returns: bool = False
) -> tuple[DataFrame, list[Header]]:
    """Return all records at or under ``path``, along with the distinct file headers.

    Each record has a sequential ``line_id``, the full ``file_name``, a ``header`` index into the returned list, and
    its text as ``line``. Records are split on their header's line ending (LF, CR LF or CR), except inside quotes. With
    ``hard_returns``, CR LF and CR also split inside quotes, so a truncated record cannot merge with the next one.
    """
    headers_by_uri = read_headers(spark, path)
    header_indices = {
        header: index
        for index, header in enumerate(dict.fromkeys(headers_by_uri.values()))
    }
    uris_by_separator: dict[str, list[str]] = {}
    for uri, header in headers_by_uri.items():
        uris_by_separator.setdefault(
            header.ending if hard_returns else header.ending[-1], []
        ).append(uri)
    lines = reduce(
        DataFrame.union,
        [
            _read_lines(
                spark,
                path,
                uris,
                separator,
                quotable=separator == "\n" or not hard_returns,
            )
            for separator, uris in (uris_by_separator or {"\n": []}).items()
        ],
    )
    boundaries = _resolve_split_boundaries(lines)
    plan = spark.sparkContext.broadcast(
        (
            boundaries,
            {uri: header_indices[header] for uri, header in headers_by_uri.items()},
        )
    )
    record_key = ["line_id", "file_name", "header"]
    records = (
        lines.mapInArrow(partial(_assemble_records, plan), _RECORD_FRAGMENT_SCHEMA)
        .filter("whole")
        .select(*record_key, "line")
    )

    if spanned_splits := [
        split
        for split, (starts_mid_record, ends_mid_record, _) in boundaries.items()
        if starts_mid_record or ends_mid_record
    ]:
        uris, starts, _ = map(set, zip(*spanned_splits))
        spanned_split_lines = lines.filter(
            F.col("file_name").isin(uris) & F.col("start").isin(starts)
        )
        separator = F.when(
            F.col("file_name").isin(uris_by_separator.get("\r", [])), "\r"
        ).otherwise("\n")
        text = F.call_function(
            "array_join",
            F.array_sort(F.collect_list(F.struct("start", "line")))["line"],
            separator,
        )
        fragments = spanned_split_lines.mapInArrow(
            partial(_assemble_records, plan), _RECORD_FRAGMENT_SCHEMA
        ).filter("NOT whole")
        records = records.union(fragments.groupBy(record_key).agg(text))
    line = F.col("line")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return records.withColumn("line", stripped_line), list(header_indices)


def drop_header_records(records: DataFrame, headers: list[Header]) -> DataFrame:
    """Drop header rows from the output of ``read_records``, including headers repeated later in a file."""
    return records.filter(
        F.col("line")
        != F.get(F.lit([header.text for header in headers] or [""]), "header")
    )
