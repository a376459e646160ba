"""Records of delivered CSV files, each with its values by column name and its raw text.

A file's first record is its header, and values belong to columns by that header
alone, so every file may order its columns in its own way.  A value in double
quotes may hold commas, line breaks and doubled quotes.  Spark's CSV reader takes
one header for all files and loses the text of broken records, hence this parser;
it reads one file at a time and hands its records on in bounded batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

#: Records that are handed to Spark at once.
BATCH_RECORDS = 10_000

_UNQUOTED = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_VALUE = re.compile(rf'(?:"([^"]*+(?:""[^"]*+)*+)"({_UNQUOTED})|(?!")({_UNQUOTED}))(,|\r?\n|\Z)')


def split_records(text: str) -> Iterator[tuple[str, list[str] | None]]:
    """Each record's raw text and values, without empty lines.

    A quote that is never closed makes the rest of the text one record without values.
    """
    start = at = 0
    values: list[str] = []
    while start < len(text):
        found = _VALUE.match(text, at)
        if not found:
            yield text[start:], None
            return
        quoted, rest, plain, end = found.groups()
        values.append(plain if quoted is None else quoted.replace('""', '"') + rest)
        at = found.end()
        if end != ",":
            if found.start(4) > start:
                yield text[start:found.start(4)], values
            start, values = at, []


def _file_rows(file_id: int, text: str, columns: tuple[str, ...]) -> Iterator[tuple]:
    records = split_records(text)
    header = next(records, ("", None))[1] or []
    if missing := [c for c in columns if c not in header]:
        yield file_id, missing, False, None, *[None] * len(columns)
        return
    places = [header.index(c) for c in columns]
    for raw, values in records:
        if values is None or len(values) != len(header):
            yield file_id, None, True, raw, *[None] * len(columns)
        else:
            yield file_id, None, False, raw, *[values[p] for p in places]


def _parse(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("fichier_id", pa.int64()), ("missing", pa.list_(pa.string())), ("malformed", pa.bool_()),
                        ("texte", pa.string()), *[(c, pa.string()) for c in columns]])
    for batch in batches:
        for file_id, text in zip(batch["fichier_id"], batch["contenu"]):
            for rows in batched(_file_rows(file_id.as_py(), text.as_py() or "", columns), BATCH_RECORDS):
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def record_schema(columns: tuple[str, ...]) -> StructType:
    return StructType([StructField("fichier_id", LongType()), StructField("missing", ArrayType(StringType())),
                       StructField("malformed", BooleanType()), StructField("texte", StringType()),
                       *[StructField(c, StringType()) for c in columns]])


def parse_csv_files(files: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The records of ``files(fichier_id, contenu)``, one whole file per row.

    Returns fichier_id, missing, malformed, texte and the named columns as text.  A
    file that lacks some of the columns (an empty file lacks all) gives one row, which
    lists them in ``missing``.  A record with more or fewer values than its header is
    ``malformed`` and has only its raw text.  Columns that are not named are ignored.
    """
    return files.select("fichier_id", "contenu").mapInArrow(partial(_parse, columns=columns), record_schema(columns))
