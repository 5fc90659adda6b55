"""DuckDB SQL fragments that state the readers of ``functions.parse`` and the current-visit rule.

The query modules build their DuckDB statements from these; tests run that SQL in DuckDB over the same
Parquet tables and compare it with the Spark result.
"""

from __future__ import annotations

from starweave.sources.extract import EXTRACT_COLUMNS


def timestamp_sql(col: str) -> str:
    """SQL for ``read_timestamp``: the lenient yyyy-MM-dd[ H:mm:ss[.f]] reader, as a UTC timestamp."""
    t = f"trim({col}, ' ')"
    pattern = r"'^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(\.\d+)?)?$'"
    return (f"(CASE WHEN regexp_matches({t}, {pattern}) "
            f"AND coalesce(try_cast(nullif(regexp_extract({t}, {pattern}, 4), '') AS INT), 0) < 24 "
            f"AND coalesce(try_cast(nullif(regexp_extract({t}, {pattern}, 6), '') AS INT), 0) < 60 "
            f"THEN try_cast(regexp_extract({t}, {pattern}, 1) || '-' || regexp_extract({t}, {pattern}, 2) || '-' "
            f"|| regexp_extract({t}, {pattern}, 3) || ' ' || coalesce(nullif(regexp_extract({t}, {pattern}, 4), ''), '0') "
            f"|| ':' || coalesce(nullif(regexp_extract({t}, {pattern}, 5), ''), '00') || ':' "
            f"|| coalesce(nullif(regexp_extract({t}, {pattern}, 6), ''), '00') "
            f"|| substr(regexp_extract({t}, {pattern}, 7), 1, 7) AS TIMESTAMP) END)")


def money_sql(col: str) -> str:
    """SQL for ``read_money``."""
    t = f"trim({col}, ' ')"
    return f"(CASE WHEN regexp_matches({t}, '^-?\\d+(\\.\\d{{1,2}})?$') THEN try_cast({t} AS DECIMAL(18,2)) END)"


def number_sql(col: str) -> str:
    """SQL for ``read_number``."""
    t = f"trim({col}, ' ')"
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$') "
            f"THEN try_cast({t} AS DOUBLE) END)")


def whole_number_sql(col: str) -> str:
    """SQL for ``read_whole_number``."""
    t = f"trim({col}, ' ')"
    return f"(CASE WHEN regexp_matches({t}, '^-?\\d+(\\.0+)?$') THEN try_cast(split_part({t}, '.', 1) AS BIGINT) END)"


def date_sql(col: str) -> str:
    """SQL for ``read_date``."""
    t = f"trim({col}, ' ')"
    return f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({t}, '%Y-%m-%d')::DATE END)"


_TIE_BREAK = ", ".join(f"{c} ASC NULLS LAST" for c in EXTRACT_COLUMNS[1:])

# The current row per non-NULL visit_id: latest ingested_at, then the smallest text columns.
CURRENT_VISITS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at),
         row_number() OVER (PARTITION BY visit_id ORDER BY ingested_at DESC, {_TIE_BREAK}) AS _rn
  FROM visit_extract WHERE visit_id IS NOT NULL) WHERE _rn = 1
"""

# Each patient's latest readable visit time and status (cutoff 2021-12-31 00:00:00).
PATIENT_STATUS_SQL = f"""
SELECT patient_id, max({timestamp_sql('visit_datetime')}) AS last_visit,
       CASE WHEN max({timestamp_sql('visit_datetime')}) <= TIMESTAMP '2021-12-31 00:00:00'
            THEN 'Inactive' ELSE 'Active' END AS patient_status
FROM visit_extract GROUP BY patient_id
"""
