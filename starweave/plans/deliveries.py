"""Jobs over delivered CSV files: read them, validate them and normalize their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.plans.publish import normalize_and_publish, published_root, table_counts
from starweave.session import use_utc, written
from starweave.sources.csv_lines import read_extract_lines, validate_lines
from starweave.sources.extract import EXTRACT_COLUMNS, read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "extract_csv_lines")


def read_extract_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every delivered file, bound to the 47 extract columns by header name."""
    return read_extract_lines(_lines(spark, root))


def validate_extract_csv(spark: SparkSession, root: str, side_table: str | None = None) -> DataFrame:
    """Damaged lines and files that disagree with their header or the delivery list.

    The problems are kept as a Parquet table in the folder ``side_table``, by default a new one, and read from there.
    """
    problems = validate_lines(_lines(spark, root), read_table(spark, root, "extract_deliveries"))
    return written(problems, "csv-problems", side_table)


def clean_records(lines: DataFrame) -> DataFrame:
    """Records without the short and long lines that validation quarantines."""
    return read_extract_lines(lines, keep_damaged=False).select(*EXTRACT_COLUMNS)


def quarantined_lines(problems: DataFrame) -> DataFrame:
    """The lines that normalization leaves out, with their problem."""
    return problems.where(F.col("problem").isin("short_record", "long_record"))


def normalize_csv_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole run from delivered files: quarantine damaged lines, normalize the rest, publish.

    The run also holds the table ``QuarantinedLines`` with the lines left out and their problem.
    """
    records = written(clean_records(_lines(spark, root)), "delivered-records")
    target = out or published_root(spark, "deliveries", f"{root.rstrip('/')}/extract_csv_lines.parquet")
    left_out = quarantined_lines(validate_lines(_lines(spark, root), read_table(spark, root, "extract_deliveries")))
    return table_counts(spark, normalize_and_publish(records, target, extra={"QuarantinedLines": left_out}))


# --- DuckDB statements -----------------------------------------------------------------------------

def _field_count_sql(c: str) -> str:
    bare = f"regexp_replace({c}, '\"([^\"]|\"\")*\"', '', 'g')"
    return f"(length({bare}) - length(replace({bare}, ',', '')) + 1)"


CLASSIFIED_LINES_SQL = f"""
h AS (SELECT file_name, regexp_replace(line, '^' || chr(65279), '') AS header FROM extract_csv_lines WHERE line_number = 1),
c AS (SELECT l.file_name, l.line_number, l.line, h.header, {_field_count_sql('l.line')} AS n,
             {_field_count_sql('h.header')} AS hn
      FROM extract_csv_lines l JOIN h USING (file_name) WHERE l.line_number > 1),
k AS (SELECT *, CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
                     WHEN regexp_replace(line, '^' || chr(65279), '') = header THEN 'repeated_header'
                     WHEN n < hn THEN 'short_record' WHEN n > hn THEN 'long_record' ELSE 'record' END AS kind FROM c)
"""

_EXPECTED = ", ".join(f"'{c}'" for c in EXTRACT_COLUMNS)

VALIDATE_EXTRACT_CSV_SQL = f"""
WITH {CLASSIFIED_LINES_SQL},
d AS (SELECT file_name, arg_max(declared_records, delivered_at) AS declared_records,
             arg_max(declared_columns, delivered_at) AS declared_columns FROM extract_deliveries GROUP BY file_name),
f AS (SELECT h.file_name, string_split(h.header, ',') AS names, {_field_count_sql('h.header')} AS hn,
             (SELECT count(*) FROM k WHERE k.file_name = h.file_name AND kind NOT IN ('blank', 'repeated_header')) AS records,
             d.declared_records, d.declared_columns, d.file_name IS NOT NULL AS delivered
      FROM h LEFT JOIN d USING (file_name))
SELECT file_name, CAST(line_number AS BIGINT) AS line_number, kind AS problem, line FROM k
WHERE kind IN ('short_record', 'long_record', 'repeated_header')
UNION ALL SELECT file_name, NULL, 'missing_columns', NULL FROM f WHERE len(list_filter([{_EXPECTED}], lambda x: NOT list_contains(names, x))) > 0
UNION ALL SELECT file_name, NULL, 'unknown_columns', NULL FROM f WHERE len(list_filter(names, lambda x: NOT list_contains([{_EXPECTED}], x))) > 0
UNION ALL SELECT file_name, NULL, 'record_count', NULL FROM f WHERE delivered AND records <> declared_records
UNION ALL SELECT file_name, NULL, 'column_count', NULL FROM f WHERE delivered AND hn <> declared_columns
UNION ALL SELECT file_name, NULL, 'not_delivered', NULL FROM f WHERE NOT delivered
"""
