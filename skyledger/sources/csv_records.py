"""CSV files whose quoted fields may hold line breaks, read in parallel.

Spark cuts large files into splits at any line, also at one inside a quoted field. Whether a split starts
inside a field depends on all splits before it. So the files are read twice:

1. A survey works out for every split in which state it would end, started outside and inside of a quoted
   field. Chained in file order, these give each split's true start. One small row per split reaches the
   driver, and the header record of every file.
2. Each task reads the records that lie whole in its split. Those that cross splits come out in fragments,
   which are joined by file and read last.

Records equal those of Python's ``csv`` module. Functions here run on executors and are pickled by value, so
executors need not have the package installed.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import work_path

#: The rest of a quoted field, from inside it, and what may follow its closing quote up to the comma.
_REST = r'[^"]*+(?:""[^"]*+)*+'
_CLOSE = re.compile(_REST + '"[^,]*+')
#: Whole fields, each with its comma, and then a quoted field without an end.
_OPEN = re.compile(rf'(?:(?:"{_REST}"[^,]*+|(?!")[^,]*+),)*+"{_REST}\Z')

#: Rows of a batch that a task gives back to Spark.
BATCH = 5000


def lines_of(text: str) -> Iterable[str]:
    """A line, ended by a line feed, cut at single carriage returns, which end lines too."""
    return io.StringIO(text, newline="") if "\r" in text else (text,)


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, if one was (``inside``) or was not before it."""
    if '"' not in line:
        return inside
    if inside:
        closed = _CLOSE.match(line)
        if not closed:
            return True
        line = line[closed.end() + 1:]
    return _OPEN.match(line) is not None


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array]]:
    """(file, split start, lines) of neighbouring lines of one split."""
    for batch in batches:
        if not batch.num_rows:
            continue
        files, starts = batch.column("file").dictionary_encode(), batch.column("start").to_numpy()
        codes = files.indices.to_numpy()
        cuts = np.flatnonzero((codes[1:] != codes[:-1]) | (starts[1:] != starts[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(starts)], strict=True):
            yield files.dictionary[int(codes[a])].as_py(), int(starts[a]), batch.column("value").slice(a, b - a)


_SURVEY = "file string, start long, after_outside boolean, after_inside boolean, header string"


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states in which each split ends, and the header record where a file starts."""
    found: dict[tuple[str, int], list] = {}
    for file, start, lines in _runs(batches):
        state = found.setdefault((file, start), [False, True, [] if start == 0 else None, start == 0])
        if state[3]:
            for line in lines.to_pylist():
                if not state[2] and not line.strip():
                    continue
                state[2].append(line + "\n")
                if not _open_after("".join(state[2])):
                    state[3] = False
                    break
        for line in pc.filter(lines, pc.match_substring(lines, '"')).to_pylist():
            for part in lines_of(line + "\n"):
                state[:2] = ends_inside(part, state[0]), ends_inside(part, state[1])
    rows = [(*key, a, b, "".join(header) if header else None) for key, (a, b, header, _) in found.items()]
    names = ["file", "start", "after_outside", "after_inside", "header"]
    types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _open_after(text: str) -> bool:
    inside = False
    for part in lines_of(text):
        inside = ends_inside(part, inside)
    return inside


class Files:
    """What tasks must know of each file: its splits, which of them start inside a field, its header."""

    def __init__(self, survey: list) -> None:
        self.starts: dict[str, list[int]] = {}
        self.inside: dict[str, list[bool]] = {}
        self.headers: dict[str, dict[str, int]] = {}
        for row in sorted(survey, key=lambda r: (r["file"], r["start"])):
            starts, inside = self.starts.setdefault(row["file"], []), self.inside.setdefault(row["file"], [False])
            starts.append(row["start"])
            inside.append(row["after_inside"] if inside[-1] else row["after_outside"])
            if row["header"] is not None:
                if _open_after(row["header"]):
                    raise ValueError(f"the header record of {row['file']} runs over a split")
                cells = next(csv.reader(lines_of(row["header"])), [])
                # Of a name that repeats the first column counts.
                self.headers[row["file"]] = {name.strip("\ufeff \t"): i for i, name in reversed(list(enumerate(cells)))}

    def states(self, file: str, start: int) -> tuple[bool, bool]:
        """Whether a split starts, and ends, inside a quoted field."""
        starts = self.starts.get(file, [])
        at = bisect_left(starts, start)
        if at == len(starts) or starts[at] != start:
            raise RuntimeError(f"{file} was split differently in its second reading; read it again")
        return self.inside[file][at], self.inside[file][at + 1]


def _cells(parts: Iterable[str], header: dict[str, int], columns: list[str]) -> Iterator[tuple[list[str | None], str]]:
    """The fields of each record in the order of ``columns``, and the record's text."""
    pending: list[str] = []

    def taken() -> Iterator[str]:
        for part in parts:
            pending.append(part)
            yield part

    places = [header.get(c, sys.maxsize) for c in columns]
    csv.field_size_limit(sys.maxsize)
    for cells in csv.reader(taken()):
        text = "".join(pending)
        pending.clear()
        if cells and (len(header) == 1 or text.strip()):
            yield [cells[i] if i < len(cells) else None for i in places], text


def _read(batches: Iterator[pa.RecordBatch], files: Files, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The records of each split in ``columns``. Fragments of records that cross splits have a ``_text``."""
    rows: list[list] = []
    names = [*columns, "_file", "_start", "_ends", "_text"]

    def batch() -> pa.RecordBatch:
        types = [*[pa.string()] * len(columns), pa.string(), pa.int64(), pa.bool_(), pa.string()]
        out = pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)
        rows.clear()
        return out

    none = [None] * len(columns)
    for file, start, parts in _splits(batches):
        inside, open_end = files.states(file, start)
        parts = iter(parts)
        if inside:
            lead = []
            for part in parts:
                lead.append(part)
                inside = ends_inside(part, inside)
                if not inside:
                    break
            rows.append([*none, file, start, not inside, "".join(lead)])
            if inside:
                continue
        last = None
        skip = start == 0
        for last_cells, text in _cells(parts, files.headers.get(file, {}), columns):
            if last is not None:
                if skip:
                    skip = False
                else:
                    rows.append([*last[0], None, None, None, None])
            last = last_cells, text
            if len(rows) >= BATCH:
                yield batch()
        if last is not None and not skip:
            rows.append([*none, file, start, False, last[1]] if open_end else [*last[0], None, None, None, None])
    yield batch()


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """(file, start, parts of lines) of each split, whose parts must be read before the next split."""
    runs = _runs(batches)
    held = next(runs, None)
    while held:
        file, start, _ = held

        def parts() -> Iterator[str]:
            nonlocal held
            while held and held[:2] == (file, start):
                for line in held[2].to_pylist():
                    yield from lines_of(line + "\n")
                held = next(runs, None)

        each = parts()
        yield file, start, each
        for _ in each:
            pass


def _join(batches: Iterator[pa.RecordBatch], files: Files, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The records whose fragments were joined."""
    for batch in batches:
        rows = [
            cells for file, text in zip(batch.column("_file").to_pylist(), batch.column("_text").to_pylist(), strict=True)
            for cells, _ in _cells(lines_of(text), files.headers[file], columns)
        ]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(len(columns))], columns)


def read_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The fields of all records of the CSV files at ``path`` as text, for the header names in ``columns``
    (null where a file or record lacks one). Only the first record of a file is its header; blank lines are
    no records; bytes that are not UTF-8 become replacement characters."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.make_valid_utf8("value").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    files = spark.sparkContext.broadcast(Files(lines.mapInArrow(_survey, _SURVEY).collect()))
    fields = ", ".join(f"`{c}` string" for c in columns)
    read = lines.mapInArrow(lambda b: _read(b, files.value, columns), f"{fields}, _file string, _start long, _ends boolean, _text string")

    if not any(map(any, files.value.inside.values())):
        return read.where("_text is null").select(*columns)

    # Some records cross splits. All rows are written once, so that joining these doesn't read the files again.
    path = work_path(spark, "csv-records")
    read.write.parquet(path)
    read = spark.read.schema(read.schema).parquet(path)
    # A fragment belongs to the record that starts after as many ends as came before the fragment.
    order = Window.partitionBy("_file").orderBy("_start", F.desc("_ends"))
    pieces = read.where("_text is not null").select("_file", "_start", "_ends", "_text")
    pieces = pieces.withColumn("_record", F.count_if("_ends").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    whole = pieces.groupBy("_file", "_record").agg(F.array_sort(F.collect_list(F.struct("_start", ~F.col("_ends"), "_text"))).alias("_all"))
    text = F.array_join(F.transform("_all", lambda p: p["_text"]), "")
    joined = whole.select("_file", text.alias("_text")).mapInArrow(lambda b: _join(b, files.value, columns), fields)
    return read.where("_text is null").select(*columns).unionByName(joined)


def _ship_by_value() -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
