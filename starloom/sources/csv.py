"""CSV folders as tables, typed CSV scans and CSV result export.

* :func:`load_folder` registers every ``*.csv`` entry directly in a folder (any
  letter case; a single file or a folder of part files as Spark writes them)
  as a temporary view named after its stem, and reports each table's shape.
* :func:`read_typed` reads one headered CSV and infers column types from the
  values: a column whose non-empty fields are all integers is ``bigint``, all
  numbers ``double``, otherwise ``string``; ISO dates stay text.  Inference is
  one distributed aggregate over the text, like Spark's own ``inferSchema``
  pass, but with the staging loader's rules.
* :func:`write_csv` saves a result with a header, NULL as an empty field,
  quotes doubled inside quoted text, spaces kept, and numbers in plain decimal
  notation; :func:`export_result` places it under
  ``outputs/<schema>/<query>_output.csv`` and replaces earlier output.

Quoted line breaks stay inside a field. Spark reads a file that may hold some in one task,
so a file too large for one task is first looked through for lines that end inside quotes; without
any it is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN
from starloom.sources.fs import list_names, total_size

# Unquoted empty fields are NULL and quoted empty fields ("") are empty text.  Spark's
# reader would turn both into NULL when nullValue is the empty string, so the reader's
# NULL marker is a control character that text fields do not hold.
READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                "encoding": "UTF-8", "mode": "FAILFAST", "inferSchema": "false",
                "nullValue": "\u0000", "emptyValue": ""}
WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "",
                 "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd",
                 "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "encoding": "UTF-8"}


@dataclass(frozen=True)
class FolderEntry:
    name: str
    path: str


def list_csv_entries(spark: SparkSession, folder: str) -> list[FolderEntry]:
    """Entries directly in ``folder`` whose name ends in ``.csv`` (any case), sorted by name.

    Listing goes through the Hadoop file system of the session, so local,
    HDFS and object-store folders work alike.  Subfolders are not searched.
    """
    entries = [FolderEntry(name[:-4], full) for name, full, _ in list_names(spark, folder)
               if name.lower().endswith(".csv") and not name.startswith(("_", "."))]
    return sorted(entries, key=lambda e: e.name)


def ends_inside_quotes(line: str) -> Column:
    """Whether a line holds an odd number of quotes, so that a quoted field goes on in the next."""
    return (F.length(line) - F.length(F.replace(F.col(line), F.lit('"'), F.lit("")))) % 2 == 1


def _has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    return not spark.read.text(path).where(ends_inside_quotes("value")).isEmpty()


def _split_bytes(spark: SparkSession) -> int:
    return int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")))


def read_text(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """A headered CSV with every column as text; empty unquoted fields are NULL.

    ``multi_line`` says whether quoted fields may hold line breaks, which makes each file one
    task. By default files small enough for one task are read that way, and larger ones only if
    they do hold such breaks.
    """
    if multi_line is None:
        multi_line = total_size(spark, [path]) <= _split_bytes(spark) or _has_quoted_breaks(spark, path)
    return spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)


def _is_blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def scan_text(text: DataFrame) -> tuple[dict[str, str], int]:
    """Column types by the loader's rules and the row count, from one aggregate pass.

    The pass parses every field of every row, so a malformed file fails here
    (under ``FAILFAST``) rather than in a later query.
    """
    checks = [F.count(F.struct(*[F.col(f"`{c}`") for c in text.columns])).alias("_rows")]
    for i, name in enumerate(text.columns):
        c = F.col(f"`{name}`")
        as_long = c.try_cast("bigint")
        int_ok = _is_blank(c) | (c.rlike(INTEGER_PATTERN) & as_long.isNotNull())
        num_ok = _is_blank(c) | c.rlike(NUMBER_PATTERN)
        checks.append(F.bool_and(int_ok).alias(f"_i{i}"))
        checks.append(F.bool_and(num_ok).alias(f"_d{i}"))
    row = text.agg(*checks).first()
    types = {}
    for i, name in enumerate(text.columns):
        all_int = row[f"_i{i}"] is not False
        all_num = row[f"_d{i}"] is not False
        types[name] = "bigint" if all_int else "double" if all_num else "string"
    return types, int(row["_rows"])


def infer_types(text: DataFrame) -> dict[str, str]:
    """Column types by the loader's rules (see :func:`scan_text`)."""
    return scan_text(text)[0] if text.columns else {}


def apply_types(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the inferred types; empty fields become NULL in numeric columns."""
    cols = []
    for name in text.columns:
        c = F.col(f"`{name}`")
        t = types[name]
        if t == "string":
            cols.append(c.alias(name))
        else:
            cols.append(F.when(c != "", c.try_cast(t)).alias(name))
    return text.select(*cols)


def read_typed(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """A headered CSV with types inferred from its values (see the module notes)."""
    text = read_text(spark, path, multi_line)
    return apply_types(text, infer_types(text))


def _load_one(spark: SparkSession, entry: FolderEntry, typed: bool, multi_line: bool | None
              ) -> tuple[DataFrame | None, int | None]:
    try:
        text = read_text(spark, entry.path, multi_line)
        if not text.columns:
            return None, None
        types, rows = scan_text(text)
    except (PySparkException, Py4JJavaError) as error:
        # Only a file whose rows do not parse is reported; any other error fails the load.
        if "MALFORMED_RECORD" not in str(error):
            raise
        return None, None
    return (apply_types(text, types) if typed else text), rows


def load_folder(spark: SparkSession, folder: str, typed: bool = True, multi_line: bool | None = None,
                parallel: int = 4) -> tuple[dict[str, DataFrame], DataFrame]:
    """Register every CSV table of ``folder`` as a temporary view; return the tables and a load report.

    The report has one row per ``.csv`` entry: table_name (the stem, case
    kept), row_count and column_count for loaded tables, and status
    ``loaded`` or ``failed``.  Each file is checked by one pass that parses
    every field (and infers the column types); a file that cannot be read is
    skipped and reported, and a folder where no table loads fails the job.
    Up to ``parallel`` files are checked at once.
    """
    tables: dict[str, DataFrame] = {}
    report_rows = []
    entries = list_csv_entries(spark, folder)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        loaded = list(pool.map(lambda e: _load_one(spark, e, typed, multi_line), entries))
    for entry, (df, rows) in zip(entries, loaded):
        if df is None:
            report_rows.append((entry.name, None, None, "failed"))
            continue
        df.createOrReplaceTempView(f"`{entry.name}`")
        tables[entry.name] = df
        report_rows.append((entry.name, rows, len(df.columns), "loaded"))
    if not tables:
        raise ValueError(f"no CSV table could be loaded from {folder}")
    schema = "table_name string, row_count bigint, column_count int, status string"
    return tables, spark.createDataFrame(report_rows, schema)


def plain_number_text(c: Column) -> Column:
    """A double as plain decimal text (no exponent) that reads back as the same value.

    Whole numbers keep one fractional digit (``18.0``), so a reader still sees
    a floating-point column.  NaN and infinities keep Spark's spelling.
    """
    s = c.cast("string")
    # Text with an exponent is one digit, a point, more digits and a power of ten; the
    # digits are kept and only the point moves.
    pattern = r"^-?([0-9])\.([0-9]+)E(-?[0-9]+)\z"
    more = F.regexp_replace(F.regexp_extract(s, pattern, 2), "0+\\z", "")
    digits = F.concat(F.regexp_extract(s, pattern, 1), more)
    power = F.regexp_extract(s, pattern, 3).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), power - F.length(more)), F.lit(".0"))
    mixed = F.concat(digits.substr(F.lit(1), power + 1), F.lit("."), digits.substr(power + 2, F.length(digits)))
    moved = F.when(power < 0, small).when(power >= F.length(more), whole).otherwise(mixed)
    return F.when(s.rlike(pattern), F.concat(F.when(s.startswith("-"), "-").otherwise(""), moved)).otherwise(s)


def to_csv_text(df: DataFrame) -> DataFrame:
    """Render float columns as plain decimal text; other columns keep their types."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_number_text(c).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV at ``path``, replacing earlier output.

    A NULL is an empty field. In a one-column result that would be an empty line, which readers
    skip, so there it is a quoted empty field, as other writers have it.
    """
    text = to_csv_text(df)
    if len(df.columns) == 1:
        text = text.select(F.coalesce(F.col(f"`{df.columns[0]}`").cast("string"), F.lit("")).alias(df.columns[0]))
    text.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with the given column types.

    In a one-column result an empty text comes back as NULL, since both are written alike.
    """
    opts = dict(READ_OPTIONS)
    opts.update({"dateFormat": WRITE_OPTIONS["dateFormat"],
                 "timestampFormat": WRITE_OPTIONS["timestampFormat"]})
    if len(schema) == 1:
        opts["nullValue"] = ""
    return spark.read.options(**opts).schema(schema).csv(path)


def output_path(root: str, schema_name: str, query_name: str) -> str:
    """``<root>/outputs/<schema>/<query>_output.csv``."""
    return f"{root.rstrip('/')}/outputs/{schema_name}/{query_name}_output.csv"


def save_result(df: DataFrame, path: str) -> DataFrame:
    """Save a result as CSV and return it read back with the result's types."""
    write_csv(df, path)
    return read_csv_with_schema(df.sparkSession, path, df.schema)


def export_result(df: DataFrame, root: str, schema_name: str, query_name: str) -> DataFrame:
    """Save a result as CSV under ``root`` and return it read back with the result's types."""
    return save_result(df, output_path(root, schema_name, query_name))


# Texts that spreadsheets and statistics tools write for a missing value.
MISSING_MARKERS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                   "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def blank_missing(text: DataFrame, markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """The table with NULL for every empty field and every field that equals a marker exactly."""
    missing = ["", *markers]
    return text.select(*[F.when(~F.col(f"`{c}`").isin(missing), F.col(f"`{c}`")).alias(c) for c in text.columns])


def completeness(text: DataFrame, table_name: str, markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """Per column of a text table: rows, empty fields, fields that equal a marker, and all others. One pass."""
    counts = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(text.columns):
        c = F.col(f"`{name}`")
        counts += [F.count_if(_is_blank(c)).alias(f"_e{i}"), F.count_if(c.isin(list(markers)) if markers else F.lit(False)).alias(f"_m{i}")]
    columns = [F.struct(F.lit(name).alias("column_name"), F.col(f"_e{i}").alias("empty_count"), F.col(f"_m{i}").alias("marker_count"))
               for i, name in enumerate(text.columns)]
    return text.agg(*counts).select("_rows", F.explode(F.array(*columns)).alias("_c")).select(
        F.lit(table_name).alias("table_name"), "_c.column_name", F.col("_rows").alias("row_count"), "_c.empty_count", "_c.marker_count",
        (F.col("_rows") - F.col("_c.empty_count") - F.col("_c.marker_count")).alias("filled_count"))
