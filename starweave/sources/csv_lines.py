"""Delivered CSV extract files, held as one row per physical line (file_name, line_number, line).

Each file's first line is its header; values bind to the 47 extract columns by header name, so
files with another column order, an extra column or a missing one all read correctly. A line is
split once at the commas outside double quotes (a regular expression), then each field is
unquoted by a higher-order ``transform``; both are built-in expressions. The header is attached to
its file's records by a join on file_name (one header row per file). No file is ever collected to
the driver or read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.sources.extract import EXTRACT_COLUMNS

# One field: preceded by the line start or a comma, a double-quoted text (quotes inside doubled)
# or any text up to the next comma. Matching it repeatedly tokenizes a line in one linear pass.
# Possessive quantifiers keep the match free of recursion, however long a quoted field is.
FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
# A quoted text and what follows its closing quote.
QUOTED = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"(.*)\z'
BOM = "\ufeff"


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, QUOTED, 1), F.lit('""'), F.lit('"'))
    whole = F.concat(inner, F.regexp_extract(field, QUOTED, 2))
    return F.nullif(F.when(field.rlike(QUOTED), whole).otherwise(field), F.lit(""))


def raw_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still on; commas inside double quotes do not split."""
    return F.regexp_extract_all(line, F.lit(FIELD), 1)


def split_fields(line: Column) -> Column:
    """The fields of a CSV line: quoted fields unquoted (a doubled quote is one quote), empty
    fields NULL, other text kept exactly."""
    return F.transform(raw_fields(line), _unquote)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double-quoted fields not counting."""
    return F.size(raw_fields(line)).cast("int")


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BOM, "")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text (byte-order mark removed), names and field count."""
    h = lines.where(F.col("line_number") == 1).select("file_name", strip_bom(F.col("line")).alias("header"))
    names = split_fields(F.col("header"))
    return h.select("file_name", "header", names.alias("names"), F.size(names).cast("int").alias("header_fields"))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header with its file's header and a kind: 'blank', 'repeated_header',
    'short_record', 'long_record' or 'record'."""
    body = lines.where(F.col("line_number") > 1).withColumn("_fields", split_fields(F.col("line")))
    joined = body.join(headers(lines), "file_name", "inner")
    n = F.size(F.col("_fields"))
    kind = (F.when(F.col("line").rlike(r"^\s*$"), "blank")
            .when(strip_bom(F.col("line")) == F.col("header"), "repeated_header")
            .when(n < F.col("header_fields"), "short_record")
            .when(n > F.col("header_fields"), "long_record")
            .otherwise("record"))
    return joined.withColumn("kind", kind)


def bind_by_header(classified: DataFrame) -> DataFrame:
    """``file_name, line_number`` and the 47 extract columns, values bound by header name."""
    out = [F.col("file_name"), F.col("line_number").cast("bigint").alias("line_number")]
    for c in EXTRACT_COLUMNS:
        pos = F.array_position(F.col("names"), F.lit(c)).cast("int")
        out.append(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)).alias(c))
    return classified.select(*out)


def read_extract_lines(lines: DataFrame, keep_damaged: bool = True) -> DataFrame:
    """Records of delivered files bound to the 47 extract columns.

    Blank lines and repeats of the header are skipped. Short records get NULL trailing columns and
    long ones lose the fields beyond the header; with ``keep_damaged=False`` both are left out.
    """
    kinds = ["record", "short_record", "long_record"] if keep_damaged else ["record"]
    return bind_by_header(classified_lines(lines).where(F.col("kind").isin(kinds)))


def validate_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per problem: damaged lines, and files whose header or counts disagree with the
    delivery list (checked against each file's latest delivery)."""
    cl = classified_lines(lines)
    line_problems = cl.where(F.col("kind").isin("short_record", "long_record", "repeated_header")) \
                      .select("file_name", F.col("line_number").cast("bigint").alias("line_number"),
                              F.col("kind").alias("problem"), "line")
    latest = (deliveries.groupBy("file_name")
              .agg(F.max_by(F.struct("declared_records", "declared_columns"), "delivered_at").alias("d")))
    records = (cl.where(F.col("kind") != "blank").where(F.col("kind") != "repeated_header")
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("records")))
    expected = F.array(*[F.lit(c) for c in EXTRACT_COLUMNS])
    files = (headers(lines).join(records, "file_name", "left").join(latest, "file_name", "left")
             .withColumn("records", F.coalesce("records", F.lit(0))))
    checks = [
        ("missing_columns", F.size(F.array_except(expected, F.col("names"))) > 0),
        ("unknown_columns", F.size(F.array_except(F.col("names"), expected)) > 0),
        ("record_count", F.col("d").isNotNull() & (F.col("records") != F.col("d.declared_records"))),
        ("column_count", F.col("d").isNotNull() & (F.col("header_fields") != F.col("d.declared_columns"))),
        ("not_delivered", F.col("d").isNull()),
    ]
    flagged = files.select("file_name", F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
                           .alias("problem")).where(F.col("problem").isNotNull())
    file_problems = flagged.select("file_name", F.lit(None).cast("bigint").alias("line_number"), "problem",
                                   F.lit(None).cast("string").alias("line"))
    return line_problems.unionByName(file_problems)
