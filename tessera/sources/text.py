"""Text and delimited-file readers: lines, CSV, declared-schema delimited files, tolerant
dictionaries, adjacency lists and signal folders whose names carry keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text: (value)."""
    return spark.read.text(path)


CSV_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_inferred(spark: SparkSession, path: str, sample: float = 1.0, bad_rows: str | None = None) -> DataFrame:
    """CSV with a header row; column types come from the values of a ``sample`` share of the rows.

    Quoted fields may hold separators, quotes (doubled) and line breaks, so files aren't split: write
    many of them. ``bad_rows`` names a column for the text of rows that don't fit the types, which
    are null in all others; it is null for the rest.
    """
    options = CSV_TEXT | {"multiLine": "true", "nullValue": "\u0000"}  # so that "" is an empty text and nothing is null
    found = spark.read.options(**options, inferSchema="true", samplingRatio=str(sample)).csv(path)
    if bad_rows is None:
        return found
    schema = T.StructType([*found.schema.fields, T.StructField(bad_rows, T.StringType())])
    return spark.read.options(**options, columnNameOfCorruptRecord=bad_rows).schema(schema).csv(path)


# What stands for characters that would end a field or line. The backslash comes first when
# writing and last when reading, so each escape has one meaning.
FIELD_ESCAPES = {"\\": "\\b", ":": "\\c", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\u0000": "\\0", "\u0001": "\\1"}


def escape_field(text: Column) -> Column:
    for plain, escape in FIELD_ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escape))
    return text


def unescape_field(text: Column) -> Column:
    for plain, escape in reversed(FIELD_ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(plain))
    return text


def _charset_lines(spark: SparkSession, path: str, charset: str) -> DataFrame:
    """Lines decoded with ``charset``: a one-column CSV read with no separator or quote in use."""
    return (spark.read.schema("value string").option("sep", "\u0001").option("quote", "\u0000")
            .option("escape", "\u0000").option("encoding", charset).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   charset: str = "UTF-8", header: bool = False, escaped: bool = False) -> DataFrame:
    """Declared-schema delimited file: any separator (also multi-character, e.g. '::'), any charset.

    ``escaped`` reads text fields as :func:`tessera.sources.sinks.write_delimited` writes them.

    Surplus trailing fields are ignored; rows with missing fields or a value
    that does not cast to its declared type are dropped.
    """
    lines = _charset_lines(spark, path, charset).filter(F.col("value").isNotNull())
    if header:
        first = lines.first()
        if first is not None:
            lines = lines.filter(F.col("value") != first[0])
    parts = F.split(F.col("value"), _regex_quote(sep))
    fields, ok = [], F.size(parts) >= len(schema.fields)
    for i, f in enumerate(schema.fields):
        tok = F.get(parts, i)
        if escaped and isinstance(f.dataType, T.StringType):
            tok = unescape_field(tok)
        val = tok if isinstance(f.dataType, T.StringType) else F.when(tok != "", tok.try_cast(f.dataType))
        ok = ok & ((tok == "") | val.isNotNull())
        fields.append(val.alias(f.name))
    return lines.filter(ok).select(*fields)


def typed_rows(lines: DataFrame, schema: T.StructType | str, sep: str = ",", col: str = "value") -> DataFrame:
    """A column of delimited lines turned into typed columns; lines that do not parse give nulls."""
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    parsed = F.from_csv(F.col(col), ddl, {"sep": sep, "mode": "PERMISSIVE"})
    return lines.select(parsed.alias("_r")).select("_r.*")


def parse_fields(lines: DataFrame, schema: T.StructType, sep: str = ",", col: str = "value") -> tuple[DataFrame, DataFrame]:
    """The lines of ``col`` whose fields fit ``schema`` as typed rows, and the other lines unchanged.

    Fields are what stands between separators; quotes and blanks mean nothing. Whole-number columns
    take an optional sign and digits within their range, text columns take anything, and other
    types what Spark can cast. Fields beyond the schema are ignored. A null line doesn't fit.
    """
    parts, fits, fields = F.split(F.col(col), _regex_quote(sep), -1), F.lit(True), []
    for i, f in enumerate(schema.fields):
        field = F.get(parts, i)
        if not isinstance(f.dataType, T.StringType):
            whole = field.rlike(r"\A[+-]?[0-9]+\z") if isinstance(f.dataType, T.IntegralType) else F.lit(True)
            field = F.when(whole, field.try_cast(f.dataType))
        fits = fits & field.isNotNull()
        fields.append(field.alias(f.name))
    marked = lines.withColumn("_fits", F.coalesce(fits, F.lit(False)))
    return marked.filter("_fits").select(*fields), marked.filter("NOT _fits").drop("_fits")


def read_id_names(spark: SparkSession, path: str, sep: str = "|", charset: str = "UTF-8",
                  max_id: int | None = None) -> DataFrame:
    """Tolerant (id, name) dictionary scan: lines with under two fields or a non-integer id are skipped,
    undecodable bytes are replaced, ids above ``max_id`` are dropped."""
    lines = _charset_lines(spark, path, charset).filter(F.col("value").isNotNull())
    parts = F.split(F.col("value"), _regex_quote(sep), 3)
    rows = lines.select(F.get(parts, 0).try_cast("long").alias("id"), F.get(parts, 1).alias("name"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("name").isNotNull())
    return rows.filter(F.col("id") <= max_id) if max_id is not None else rows


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """(src, dst) from lines 'id n1 n2 ...'; one id may span several lines."""
    from tessera.operators.graph import parse_edges

    return parse_edges(read_lines(spark, path).withColumnRenamed("value", "line"))


def read_signal_files(spark: SparkSession, path: str, pattern: str, name_regex: str,
                      keys: list[str], schema: T.StructType | None = None, fmt: str = "csv") -> DataFrame:
    """Many signal files as one table, key columns taken from each file's name.

    ``pattern`` filters file names (``pathGlobFilter``); ``name_regex`` has one
    capture group per entry of ``keys``, applied to the file name.
    """
    reader = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.format(fmt).load(path)
    name = F.col("_metadata.file_name")
    return df.select(*[F.regexp_extract(name, name_regex, i + 1).alias(k) for i, k in enumerate(keys)], "*")


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
