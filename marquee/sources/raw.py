"""Raw export readers.

Every raw table is read against a declared schema: the declared columns are
selected (so Parquet scans prune everything else), cast with ``try_cast`` so a
bad value becomes NULL instead of failing the job, and optional columns that an
export lacks are added as typed NULLs. An optional table that does not exist
loads as an empty frame of the declared schema.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.records import PLACE_BITS, csv_records

TITLES = "anime_raw"
GENRES = "anime_genres_raw"
ENTITIES = "entities_raw"
COMPANIES = "anime_companies_raw"
CHARACTERS = "anime_characters_raw"
VOICES = "anime_voice_actors_raw"
RAW_TABLES = (TITLES, GENRES, ENTITIES, COMPANIES, CHARACTERS, VOICES)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    TITLES: _schema(
        ("line_no", T.LongType()), ("anime_id", T.LongType()), ("title", T.StringType()),
        ("score", T.DoubleType()), ("rank", T.LongType()), ("popularity", T.LongType()),
        ("members", T.LongType()), ("synopsis", T.StringType()), ("start_date", T.StringType()),
        ("end_date", T.StringType()), ("type", T.StringType()), ("episodes", T.StringType()),
        ("image_url", T.StringType()), ("scraped_at", T.TimestampType()),
    ),
    GENRES: _schema(("line_no", T.LongType()), ("anime_id", T.LongType()), ("genre", T.StringType())),
    ENTITIES: _schema(
        ("line_no", T.LongType()), ("entity_id", T.LongType()), ("entity_type", T.StringType()),
        ("name", T.StringType()), ("image_url", T.StringType()),
    ),
    COMPANIES: _schema(
        ("line_no", T.LongType()), ("anime_id", T.LongType()), ("company_id", T.LongType()),
        ("role", T.StringType()),
    ),
    CHARACTERS: _schema(
        ("line_no", T.LongType()), ("anime_id", T.LongType()), ("character_id", T.LongType()),
        ("role", T.StringType()),
    ),
    VOICES: _schema(
        ("line_no", T.LongType()), ("character_id", T.LongType()), ("person_id", T.LongType()),
        ("language", T.StringType()),
    ),
}

# Columns an export may leave out; they load as NULL.
OPTIONAL_COLUMNS = {CHARACTERS: {"role"}, VOICES: {"language"}}
# Tables whose absence means "nothing to load" rather than an error.
OPTIONAL_TABLES = {CHARACTERS}


def table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, optional: set[str] = frozenset()) -> DataFrame:
    """Select, order and type the declared columns; add absent optional ones as NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                src = src.try_cast(field.dataType)
            cols.append(src.alias(field.name))
        elif field.name in optional:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"column {field.name!r} is required but missing")
    return df.select(*cols)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw export against its declared schema: ``<name>.parquet``, or else
    ``<name>.csv`` with a header, a file or a folder of files. A CSV export has no line numbers;
    its rows are numbered in file order."""
    schema, optional = RAW_SCHEMAS[name], OPTIONAL_COLUMNS.get(name, set())
    path = table_path(raw_dir, name)
    csv_path = path[: -len(".parquet")] + ".csv"
    if not exists(spark, path):
        if exists(spark, csv_path):
            return read_csv(spark, csv_path, schema, optional=optional, line_col="line_no")
        if name in OPTIONAL_TABLES:
            return empty_frame(spark, schema)
    return conform(spark.read.parquet(path), schema, optional)


def read_raw_as_is(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read a raw export with whatever schema it carries (for profiling); CSV columns
    are text, but for the row number."""
    path = table_path(raw_dir, name)
    csv_path = path[: -len(".parquet")] + ".csv"
    if not exists(spark, path) and exists(spark, csv_path):
        return csv_text(spark, csv_path, line_col="line_no")
    return spark.read.parquet(path)


# Tokens that pandas' CSV reader treats as missing by default; a CSV export is
# read with all of them mapped to NULL so it matches what the loaders expect.
CSV_NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def missing_as_null(df: DataFrame, na_tokens: list[str] | None = None) -> list[Column]:
    """The text columns of a CSV export with missing-value tokens as NULL."""
    tokens = CSV_NA_TOKENS if na_tokens is None else na_tokens
    return [F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in df.columns]


def csv_text(spark: SparkSession, path: str, *, multiline: bool = True, na_tokens: list[str] | None = None,
             line_col: str | None = None, split: bool = False) -> DataFrame:
    """A header CSV export as it is: every column as text, quoted fields with line breaks
    and doubled quotes, missing-value tokens as NULL. ``line_col`` and ``split`` as in ``read_csv``."""
    raw = (spark.read.option("header", True).option("multiLine", multiline)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
           .csv(path))
    columns = missing_as_null(raw, na_tokens)
    if line_col and not (multiline or split):
        raise ValueError("rows can only be numbered in files that are read whole or by records")
    if line_col or split:
        names = sorted((f.rsplit("/", 1)[-1] for f in raw.inputFiles()), key=unquote)
        file_no = F.array_position(F.lit(names), F.col("_metadata.file_name"))
    if split:
        records = csv_records(spark, path, file_no)
        # The first record of each file is its header.
        rows = records.where((F.col("position").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) > 0) & (F.col("text") != ""))
        fields = F.from_csv("text", ", ".join(f"_{i} string" for i in range(len(raw.columns))), {"quote": '"', "escape": '"'})
        parsed = rows.select("position", fields.alias("_row")).select(
            "position", *[F.col(f"_row._{i}").alias(c) for i, c in enumerate(raw.columns)])
        return parsed.select(*columns, *([F.col("position").alias(line_col)] if line_col else []))
    if line_col:
        # A file is read by one task, whose row numbers take the low 33 bits of this id.
        row_no = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        columns.append((F.shiftleft(file_no, 33) + row_no).alias(line_col))
    return raw.select(columns)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *, multiline: bool = True,
             na_tokens: list[str] | None = None, optional: set[str] = frozenset(),
             line_col: str | None = None, split: bool = False) -> DataFrame:
    """Read a header CSV export: quoted fields with embedded newlines and doubled
    quotes, missing-value tokens as NULL, then conform to ``schema``.

    Columns are read as text and typed with ``try_cast``; a value that does not
    parse becomes NULL. Each file is read by one task, unless ``multiline`` is off, for
    files without embedded newlines, or ``split`` is on: many tasks then find the records
    of one large file by its quotes (see ``sources.records`` for what such files must keep to).
    ``line_col`` adds a number that grows along the rows of a file and from file to
    file in order of their names; it needs ``multiline`` or ``split``.
    """
    return conform(csv_text(spark, path, multiline=multiline, na_tokens=na_tokens, line_col=line_col, split=split),
                   schema, optional)


def csv_exports(spark: SparkSession, folder: str) -> list[str]:
    """Names of the CSV exports (files or folders of files) in ``folder``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    return sorted(n for n in (f.getPath().getName() for f in found) if n.endswith(".csv"))


def bulk_load_csv(spark: SparkSession, path: str, columns: list[tuple[str, T.DataType]], *,
                  sep: str = ",", quote: str = '"', skip_header: bool = True) -> DataFrame:
    """Bind CSV fields by position, not by header name, to ``columns``.

    This is how a bulk file load treats an export: the first field goes to the
    first column whatever its header says. Surplus fields are ignored and missing
    ones load as NULL.
    """
    raw = (spark.read.option("header", skip_header).option("sep", sep).option("quote", quote)
           .option("escape", quote).csv(path))
    cols = []
    for i, (name, dtype) in enumerate(columns):
        if i < len(raw.columns):
            cols.append(F.col(f"`{raw.columns[i]}`").try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)


def bind_by_position(df: DataFrame, columns: list[tuple[str, T.DataType]],
                     skip: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Bind an export's fields to ``columns`` by position, not by name, as a
    bulk file load does; the ``skip`` columns (load metadata such as the line
    number) are carried through unchanged and take no position. Surplus fields
    are ignored; missing ones load as NULL; values that do not fit the target
    type load as NULL."""
    fields = [c for c in df.columns if c not in skip]
    cols = [F.col(c) for c in skip if c in df.columns]
    for i, (name, dtype) in enumerate(columns):
        if i < len(fields):
            cols.append(F.col(f"`{fields[i]}`").try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)
