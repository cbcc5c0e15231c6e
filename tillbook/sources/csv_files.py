"""Read and write CSV with headers, preserving nulls, empty strings, whitespace and line breaks.

An unquoted empty field is null and `""` is an empty string. Because values may span lines, each
file is read by a single task. Deliver large tables as multiple files or, if no value contains a
line break, disable `MULTI_LINE_SETTING` so that Spark can split them.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.errors import InvalidDataError, MissingInputError
from tillbook.functions.csv_fields import is_valid, cast_field
from tillbook.functions.expressions import alias_expressions
from tillbook.operators.joins import union_all
from tillbook.sources.files import Folder, unglobbed
from tillbook.sources.schemas import TableSchema, require_columns

MULTI_LINE_SETTING = "spark.tillbook.csv.multiLine"

# The files are not splittable, so cap their size regardless of the size of the writing task.
_MAX_ROWS_PER_FILE = 100_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    # Sentinel the parser uses for unquoted empty fields. By default, `""` would also be null.
    "nullValue": "\0null\0",
}

_LINE_PATTERN = re.compile(r"([^\r\n]+)(\r\n|\r|\n)")
_MAX_HEADER_BYTES = 1 << 16

_PARSE_ERROR_PATTERN = re.compile(
    r"(bad value in|Malformed records|CSV header|Unescaped quote).*"
)


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files to a new directory. Fail if the path already exists."""
    writer = rows.write.options(**_DIALECT, maxRecordsPerFile=_MAX_ROWS_PER_FILE)
    writer.csv(path, compression=compression)


def read_csv(spark: SparkSession, csv_dir: str, table: TableSchema) -> DataFrame:
    """Read `<table>.csv` (a file or a directory) and cast its columns to the declared types.

    Each file's line separator is detected from its header. A missing file or column raises
    immediately. A malformed line or invalid value fails the action that reads it, reporting the
    column and the value.
    """
    folder = Folder(spark, csv_dir)
    name = f"{table.name}.csv"
    paths_by_header = defaultdict(list)
    for path in folder.data_files(name):
        head = folder.first_bytes(path, _MAX_HEADER_BYTES).decode(
            "utf-8-sig", "replace"
        )
        if header_match := _LINE_PATTERN.search(head + "\n"):
            paths_by_header[header_match.groups()].append(unglobbed(path))
    if not paths_by_header:
        raise MissingInputError(f"there is no CSV file at {folder.join(name)}")

    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true")
    dfs = []
    for (header, line_sep), paths in paths_by_header.items():
        fields = [
            StructField(column, StringType()) for column in next(csv.reader([header]))
        ]
        reader = spark.read.schema(StructType(fields)).options(
            **_DIALECT, **_STRICT_READ_OPTIONS
        )
        # Set lineSep explicitly: auto-detection also normalizes line breaks in quoted values.
        dfs.append(reader.csv(paths, multiLine=multi_line, lineSep=line_sep))
        require_columns(dfs[-1], table.columns, paths[0])

    exprs = {}
    for column, dtype in table.columns.items():
        error_expr = f"raise_error(concat('bad value in {column}: ', {column}))"
        exprs[column] = (
            f"if({is_valid(column, dtype)}, {cast_field(column, dtype)}, {error_expr})"
        )
    return union_all(dfs).select(*alias_expressions(**exprs))


@contextmanager
def faults_explained(table: str) -> Iterator[None]:
    """Convert parse errors from an action on `read_csv` output to `InvalidDataError`.

    Other errors, such as cluster failures, propagate unchanged.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_match = _PARSE_ERROR_PATTERN.search(str(error))
        if error_match is None:
            raise
        raise InvalidDataError(
            f"{table}.csv is faulty: {error_match.group()}"
        ) from error
