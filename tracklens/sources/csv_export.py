"""Parsing raw CSV export files held as text (one row per file) into typed track records.

A file body is cut into records with one regular expression (a record ends
at LF or CR LF outside double quotes), each record is tokenized by Spark's
own CSV parser (`from_csv`), and every field is checked against the declared
schema before it is cast. Records whose field count differs from the header,
or with a value that does not parse, go to a quarantine with the reason.
All of it is built-in SQL functions; no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens import catalog

# A quote opens a quoted field only at the start of a field; elsewhere, and where none closes it, it is
# ordinary text. Possessive quantifiers keep the Java regex engine from backtracking over long fields.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD = f'(?:{_QUOTED}[^,\\n]*+|[^,\\n]++)?+'
_RECORD = f'({_FIELD}(?:,{_FIELD})*+)\\n'

_WHOLE = "^[+-]?[0-9]+$"
_DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Output columns of a parsed export record.
SCAN_COLUMNS = ["file_id", "record_no", "row_id", *catalog.RAW_DATA_COLUMNS]


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The `.csv` files of a folder as export files (file_id, exported_at, body); fails if there are none.

    The file name is the id, so files come in the order of their names. A file
    is read as one value, which Spark limits to 2 GB; large exports must be
    split into several files. A byte order mark is not part of the text.
    """
    files = spark.read.option("pathGlobFilter", "*.[cC][sS][vV]").text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_id"), F.lit(None).cast("timestamp").alias("exported_at"),
        F.regexp_replace("value", "^\\x{FEFF}", "").alias("body"))
    if files.isEmpty():
        raise ValueError(f"no CSV files in {folder}")
    return files


def split_records(files: DataFrame) -> DataFrame:
    """One row per record: file columns, `has_index`, `record_no` (0-based after the header), `record`."""
    body = F.col("body")
    closed = F.when(body.endswith("\n"), body).otherwise(F.concat(body, F.lit("\n")))
    # Bodies take little room when stored but much work to parse, so they are dealt out instead of parsed where they are read.
    recs = files.repartition("file_id").select(
        "file_id", "exported_at", F.regexp_extract_all(closed, F.lit(_RECORD), 1).alias("_recs"))
    header = F.regexp_replace(F.element_at("_recs", 1), "\\r$", "")
    with_header = recs.select("file_id", "exported_at",
                              F.split(header, ",").alias("_header"), "_recs")
    exploded = with_header.select(
        "file_id", "exported_at",
        (F.element_at("_header", 1) == F.lit("")).alias("has_index"),
        F.size("_header").alias("header_fields"),
        # the outer form gives a body without records one null row, and keeps Spark from matching all bodies beforehand to drop it
        F.posexplode_outer("_recs").alias("_pos", "_rec"))
    return exploded.where(F.col("_pos") > 0).select(
        "file_id", "exported_at", "has_index", "header_fields",
        (F.col("_pos") - F.lit(1)).cast("long").alias("record_no"),
        F.regexp_replace("_rec", "\\r$", "").alias("record"))


def _field_count(record: Column) -> Column:
    return F.size(F.split(F.regexp_replace(record, f"(^|,){_QUOTED}", "$1"), ",", -1))


_TYPE_CODES = {"int": "int", "bigint": "bigint", "double": "double", "boolean": "boolean", "string": "string"}


def _check(x: Column, code: Column) -> Column:
    """True when text `x` parses as the type named by `code` (NULL text is fine)."""
    words = F.array(*[F.lit(w) for w in (*catalog.TRUE_WORDS, *catalog.FALSE_WORDS)])
    return (F.when(x.isNull(), F.lit(True))
            .when(code == F.lit("int"), x.rlike(_WHOLE) & x.try_cast("int").isNotNull())
            .when(code == F.lit("bigint"), x.rlike(_WHOLE) & x.try_cast("bigint").isNotNull())
            .when(code == F.lit("double"), x.rlike(_DECIMAL))
            .when(code == F.lit("boolean"), F.array_contains(words, x))
            .otherwise(F.lit(True)))


def _typed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isin(*catalog.TRUE_WORDS), F.lit(True)).when(c.isin(*catalog.FALSE_WORDS), F.lit(False))
    if isinstance(dtype, T.StringType):
        return c
    return c.try_cast(dtype.simpleString())


def parse_records(records: DataFrame) -> DataFrame:
    """Tokenize records and validate them: adds typed columns and `reason` (NULL when good).

    The field checks run as array functions over all fields at once, which
    keeps the generated code small however many columns the schema has.
    """
    names = ["row_id", *catalog.RAW_DATA_COLUMNS]
    n = len(names)
    raw_schema = ", ".join(f"f{i} STRING" for i in range(n))
    opts = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000", "emptyValue": ""}
    parsed = records.select("*", F.from_csv(F.col("record"), raw_schema, opts).alias("_f"),
                            _field_count(F.col("record")).alias("_nf"))
    every = F.array(*[F.col(f"_f.f{i}") for i in range(n)])
    # without an index column the fields start one place earlier: put a NULL row_id in front
    shifted = F.when(F.col("has_index"), every).otherwise(
        F.concat(F.array(F.lit(None).cast("string")), F.slice(every, 1, n - 1)))
    tokens = F.array(*[F.lit(t) for t in catalog.MISSING_TOKENS])
    texts = F.transform(shifted, lambda x: F.when(F.array_contains(tokens, x), F.lit(None).cast("string"))
                        .otherwise(x))
    fields = parsed.select("file_id", "exported_at", "record_no", "has_index", "header_fields", "_nf",
                           texts.alias("_t"))
    codes = F.array(*[F.lit(_TYPE_CODES[catalog.RAW_TYPES[c].simpleString()]) for c in names])
    labels = F.array(*[F.lit(f"bad_value:{c}") for c in names])
    ok = F.zip_with(F.col("_t"), codes, _check)
    first_bad = F.array_position(ok, F.lit(False))
    reason = (F.when(F.col("_nf") != F.col("header_fields"), F.lit("field_count"))
              .when(first_bad > 0, F.element_at(labels, first_bad.cast("int"))))
    checked = fields.select("file_id", "exported_at", "record_no", "has_index", "_t", reason.alias("reason"))
    return checked.select("file_id", "exported_at", "record_no", "has_index", "reason",
                          *[_typed(F.element_at("_t", i + 1), catalog.RAW_TYPES[c]).alias(c)
                            for i, c in enumerate(names)])


def csv_scan(files: DataFrame) -> DataFrame:
    """Good records of the export files, typed by the declared schema (missing-value tokens as NULL)."""
    parsed = parse_records(split_records(files))
    return parsed.where(F.col("reason").isNull()).select(*SCAN_COLUMNS)


def csv_quarantine(files: DataFrame) -> DataFrame:
    """Rejected records: file, record position and the reason."""
    parsed = parse_records(split_records(files))
    return parsed.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason")
