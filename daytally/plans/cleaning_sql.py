"""Reference SQL for the feed cleaning, the merge and the warehouse checks.

Plain SQL over the raw feeds and warehouse tables registered as views under
their own names, used to check the Spark plans in
:mod:`daytally.plans.cleaning` and :mod:`daytally.plans.loading` on small data.
Written for DuckDB.  Counts are parsed without a detour through double where
they are plain integers, so values beyond 2^53 stay exact.
"""

from __future__ import annotations

import functools

from daytally.functions.text import MISDECODED_BOM, NA_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_LONG_MAX = 2**63 - 1
_LONG_MIN = -(2**63)


def _na(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def _integer(x: str) -> str:
    """The integer a text cell denotes, as HUGEINT, or NULL."""
    dbl = f"TRY_CAST({x} AS DOUBLE)"
    exact = f"TRY_CAST({x} AS HUGEINT)"
    v = (f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN {exact} "
         f"WHEN regexp_full_match({x}, '{_NUMBER}') AND {dbl} = floor({dbl}) "
         f"AND abs({dbl}) < 1e19 THEN CAST({dbl} AS HUGEINT) END)")
    return f"(CASE WHEN {v} BETWEEN {_LONG_MIN} AND {_LONG_MAX} THEN {v} END)"


def _count(x: str) -> str:
    return f"CAST(CASE WHEN {_integer(x)} >= 0 THEN {_integer(x)} ELSE 0 END AS BIGINT)"


def _outcome(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'null' WHEN {_integer(x)} IS NULL THEN 'invalid' "
            f"WHEN {_integer(x)} < 0 THEN 'negative' ELSE 'valid' END")


@functools.lru_cache(maxsize=1)
def _digits() -> str:
    """RE2 class of the characters Python's ``str.isdigit`` accepts."""
    import sys
    ranges, start, prev = [], None, None
    for cp in range(sys.maxunicode + 1):
        if chr(cp).isdigit():
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                ranges.append((start, prev))
                start = prev = cp
    ranges.append((start, prev))
    return "[" + "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges) + "]"


def _parse_date(x: str) -> str:
    return (f"CAST(coalesce(try_strptime({x}, '%Y-%m-%d'), try_strptime({x}, '%m/%d/%Y')) "
            f"AS DATE)")


_FEED_COLUMNS = ("Date_reported", "Country_code", "Country", "WHO_region", "New_cases",
                 "Cumulative_cases", "New_deaths", "Cumulative_deaths")


def _clean_cell(c: str) -> str:
    return _na(f"replace({c}, '{MISDECODED_BOM}', '')")


READ_NATIONAL_FEED_SQL = "SELECT line_no, " + ", ".join(
    f"{_clean_cell(c)} AS {c.lower()}" for c in _FEED_COLUMNS) + " FROM country_feed"

_NATIONAL_CTE = f"""feed AS ({READ_NATIONAL_FEED_SQL}),
keyed AS (SELECT *, lower(country) AS country_key FROM feed WHERE country IS NOT NULL),
by_text AS (SELECT * FROM keyed
            QUALIFY row_number() OVER (PARTITION BY country_key, date_reported
                                       ORDER BY line_no) = 1),
parsed AS (SELECT *, {_parse_date('date_reported')} AS d FROM by_text
           WHERE date_reported IS NOT NULL),
in_year AS (SELECT * FROM parsed WHERE d IS NOT NULL AND year(d) = 2020
            QUALIFY row_number() OVER (PARTITION BY country_key, d ORDER BY line_no) = 1)"""

CLEAN_NATIONAL_ALL_COUNTRIES_SQL = f"""WITH {_NATIONAL_CTE}
SELECT country_key, d AS date_reported, country, {_count('new_deaths')} AS new_deaths,
       {_count('cumulative_deaths')} AS cumulative_deaths
FROM in_year"""

CLEAN_NATIONAL_FEED_SQL = f"""WITH {_NATIONAL_CTE}
SELECT d AS date_reported, country, {_count('new_deaths')} AS new_deaths,
       {_count('cumulative_deaths')} AS cumulative_deaths
FROM in_year WHERE country_key = lower('Tierra Alta')"""

NATIONAL_FEED_REJECTS_SQL = f"""WITH feed AS ({READ_NATIONAL_FEED_SQL}),
home AS (SELECT line_no, date_reported,
                row_number() OVER (PARTITION BY date_reported ORDER BY line_no) AS rn,
                {_parse_date('date_reported')} AS d
         FROM feed WHERE lower(country) = lower('Tierra Alta')),
first_rule AS (
  SELECT line_no, date_reported, d,
         CASE WHEN rn > 1 THEN 'duplicate_text' WHEN date_reported IS NULL THEN 'null_key'
              WHEN d IS NULL THEN 'bad_date' WHEN year(d) <> 2020 THEN 'other_year' END AS reason
  FROM home),
second_rule AS (
  SELECT line_no, date_reported,
         CASE WHEN row_number() OVER (PARTITION BY d ORDER BY line_no) > 1
              THEN 'duplicate_date' END AS reason
  FROM first_rule WHERE reason IS NULL)
SELECT line_no, reason, date_reported FROM first_rule WHERE reason IS NOT NULL
UNION ALL
SELECT line_no, reason, date_reported FROM second_rule WHERE reason IS NOT NULL"""


def _town_lines_cte() -> str:
    d = _digits()
    return f"""lines AS (
  SELECT line_no, {_na('departamento')} AS department, {_na('municipio')} AS town, poblacion,
         COLUMNS('2020')
  FROM town_feed),
firsts AS (SELECT * FROM lines
           QUALIFY row_number() OVER (PARTITION BY department, town ORDER BY line_no) = 1),
kept AS (SELECT * FROM firsts
         WHERE department IS NOT NULL AND town IS NOT NULL
           AND NOT regexp_matches(department, '{d}') AND NOT regexp_matches(town, '{d}')),
cells AS (SELECT * FROM kept UNPIVOT INCLUDE NULLS (raw FOR day_header IN (COLUMNS('2020'))))"""


def _header_date(h: str) -> str:
    mdy = (f"try_strptime(regexp_extract({h}, '^d_([0-9]{{1,2}})_([0-9]{{1,2}})_([0-9]{{4}})$', 3)"
           f" || '-' || regexp_extract({h}, '^d_([0-9]{{1,2}})_([0-9]{{1,2}})_([0-9]{{4}})$', 1)"
           f" || '-' || regexp_extract({h}, '^d_([0-9]{{1,2}})_([0-9]{{1,2}})_([0-9]{{4}})$', 2),"
           f" '%Y-%m-%d')")
    ymd = (f"try_strptime(regexp_extract({h}, '^d_([0-9]{{4}})_([0-9]{{1,2}})_([0-9]{{1,2}})$', 1)"
           f" || '-' || regexp_extract({h}, '^d_([0-9]{{4}})_([0-9]{{1,2}})_([0-9]{{1,2}})$', 2)"
           f" || '-' || regexp_extract({h}, '^d_([0-9]{{4}})_([0-9]{{1,2}})_([0-9]{{1,2}})$', 3),"
           f" '%Y-%m-%d')")
    return f"CAST(coalesce({mdy}, {ymd}) AS DATE)"


def clean_local_feed_sql() -> str:
    return f"""WITH {_town_lines_cte()}
SELECT department, town, {_count(_na('poblacion'))} AS population, day_header,
       {_count(_na('raw'))} AS count
FROM cells"""


def local_feed_cell_audit_sql() -> str:
    return f"""WITH {_town_lines_cte()},
all_cells AS (SELECT 'population' AS field, {_outcome(_na('poblacion'))} AS outcome FROM kept
              UNION ALL
              SELECT 'count', {_outcome(_na('raw'))} FROM cells)
SELECT field, outcome, CAST(count(*) AS BIGINT) AS cells FROM all_cells GROUP BY field, outcome"""


def local_feed_rejects_sql() -> str:
    d = _digits()
    return f"""WITH lines AS (
  SELECT line_no, {_na('departamento')} AS department, {_na('municipio')} AS town,
         row_number() OVER (PARTITION BY {_na('departamento')}, {_na('municipio')}
                            ORDER BY line_no) AS rn
  FROM town_feed),
r AS (SELECT line_no,
             CASE WHEN rn > 1 THEN 'duplicate'
                  WHEN department IS NULL OR town IS NULL THEN 'null_key'
                  WHEN regexp_matches(department, '{d}') OR regexp_matches(town, '{d}')
                  THEN 'digit_in_name' END AS reason,
             department, town
      FROM lines)
SELECT line_no, reason, department, town FROM r WHERE reason IS NOT NULL"""


def merged_rows_cte() -> str:
    """CTEs ending in ``merged``: one row per kept line and day column, with
    line_no, day_header and the merged columns."""
    return f"""{_town_lines_cte()}, {_NATIONAL_CTE},
national AS (SELECT d, {_count('new_deaths')} AS national_count,
                    {_count('cumulative_deaths')} AS national_cumulative
             FROM in_year WHERE country_key = lower('Tierra Alta')),
local AS (SELECT line_no, day_header, department, town,
                 {_count(_na('poblacion'))} AS population,
                 {_header_date('day_header')} AS date, {_count(_na('raw'))} AS local_count
          FROM cells),
merged AS (SELECT l.line_no, l.day_header, l.department, l.town, l.population, l.date,
                  l.local_count, n.d AS date_reported, n.national_count, n.national_cumulative
           FROM local l LEFT JOIN national n ON l.date = n.d)"""


def merge_sources_sql() -> str:
    return f"""WITH {merged_rows_cte()}
SELECT department, town, population, date, local_count, date_reported, national_count,
       national_cumulative
FROM merged"""


WAREHOUSE_INTEGRITY_CHECK_SQL = """
SELECT 'department_duplicate_name' AS check_name,
       CAST(count(*) - count(DISTINCT name) AS BIGINT) AS violations FROM department
UNION ALL
SELECT 'town_duplicate_key', CAST(count(*) - (SELECT count(*) FROM
       (SELECT DISTINCT department_id, name FROM town)) AS BIGINT) FROM town
UNION ALL
SELECT 'town_orphan', CAST(count(*) AS BIGINT) FROM town
WHERE department_id IS NULL OR department_id NOT IN (SELECT id FROM department)
UNION ALL
SELECT 'department_orphan', CAST(count(*) AS BIGINT) FROM department
WHERE country_id IS NULL OR country_id NOT IN (SELECT id FROM country)
UNION ALL
SELECT 'local_orphan', CAST(count(*) AS BIGINT) FROM local_daily
WHERE town_id IS NULL OR town_id NOT IN (SELECT id FROM town)
UNION ALL
SELECT 'local_duplicate_key', CAST(count(*) - (SELECT count(*) FROM
       (SELECT DISTINCT date, town_id FROM local_daily WHERE town_id IS NOT NULL)) AS BIGINT)
FROM local_daily WHERE town_id IS NOT NULL
UNION ALL
SELECT 'national_duplicate_date', CAST(count(*) - (SELECT count(*) FROM
       (SELECT DISTINCT date, country_id FROM national_daily)) AS BIGINT) FROM national_daily
UNION ALL
SELECT 'national_orphan', CAST(count(*) AS BIGINT) FROM national_daily
WHERE country_id IS NULL OR country_id NOT IN (SELECT id FROM country)"""

_REPLAY_CTE = """replay AS (
  SELECT r.reject_id, r.attempt + 1 AS attempt, r.batch_id,
         CASE WHEN r.date IS NULL THEN 'quarantined'
              WHEN t.id IS NULL THEN 'quarantined'
              WHEN EXISTS (SELECT 1 FROM local_daily l WHERE l.date = r.date AND l.town_id = t.id)
              THEN 'already_loaded' ELSE 'loaded' END AS status,
         CASE WHEN r.date IS NULL THEN 'bad_date' WHEN t.id IS NULL THEN 'unknown_town' END
           AS reason,
         CASE WHEN r.date IS NOT NULL THEN t.id END AS town_id
  FROM rejected_rows r
  LEFT JOIN department d ON d.name = r.department
  LEFT JOIN town t ON t.department_id = d.id AND t.name = r.town)"""

REPLAY_STATUSES_SQL = f"""WITH {_REPLAY_CTE}
SELECT reject_id, CAST(attempt AS INTEGER) AS attempt, status, reason, town_id FROM replay"""

LOAD_AUDIT_SQL = f"""WITH {_REPLAY_CTE},
events AS (SELECT attempt, 'quarantined' AS status, batch_id FROM rejected_rows
           UNION ALL SELECT attempt, status, batch_id FROM replay)
SELECT CAST(attempt AS INTEGER) AS attempt, status,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches, CAST(count(*) AS BIGINT) AS rows
FROM events GROUP BY attempt, status"""


def _profile_of(table: str, strip_bom: bool) -> str:
    cell = "COLUMNS(*)::VARCHAR"
    if strip_bom:
        cell = f"replace({cell}, '{MISDECODED_BOM}', '')"
    return f"""SELECT '{table}' AS table_name, column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE v IN ({_TOKENS})) AS BIGINT) AS na_tokens,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND v NOT IN ({_TOKENS})) AS BIGINT) AS non_null,
       CAST(count(DISTINCT v) FILTER (WHERE v NOT IN ({_TOKENS})) AS BIGINT) AS distinct_count
FROM (SELECT * FROM (SELECT {cell} FROM {table})
      UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
GROUP BY column_name"""


RAW_FEED_PROFILE_SQL = (_profile_of("town_feed", False) + "\nUNION ALL\n"
                        + _profile_of("country_feed", True))
