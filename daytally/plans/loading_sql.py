"""Reference SQL for the town feed's header audit, load order, load blocks and
block validation, over the raw feeds registered as views under their own
names.  Column order comes from the catalog's ordinal positions.  Written for
DuckDB.
"""

from __future__ import annotations

from daytally.plans.cleaning_sql import _header_date, merged_rows_cte

_COLUMN_ORDER = """cols AS (
  SELECT column_name AS header, ordinal_position AS p FROM information_schema.columns
  WHERE table_name = 'town_feed')"""

LOCAL_FEED_HEADER_AUDIT_SQL = f"""WITH {_COLUMN_ORDER},
c AS (SELECT row_number() OVER (ORDER BY p) AS position, header, lower(header) AS header_lower
      FROM cols WHERE lower(header) <> 'line_no'),
k AS (SELECT *, {_header_date('header_lower')} AS d,
             CASE WHEN header_lower IN ('departamento', 'municipio', 'poblacion') THEN 'identity'
                  WHEN header_lower IN ('codigo_departamento', 'codigo_municipio') THEN 'code'
                  WHEN NOT contains(header_lower, '2020') THEN 'other_year'
                  WHEN {_header_date('header_lower')} IS NOT NULL THEN 'day'
                  ELSE 'bad_date' END AS kind
      FROM c)
SELECT CAST(position AS INTEGER) AS position, header, header_lower, kind,
       CASE WHEN kind = 'day' THEN d END AS date,
       kind = 'identity' OR (kind <> 'code' AND contains(header_lower, '2020')) AS kept,
       coalesce(kind = 'day' AND sum(CASE WHEN kind = 'day' THEN 1 ELSE 0 END)
                OVER (PARTITION BY d ORDER BY position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0, false)
         AS repeat_date
FROM k"""


def _blocks_cte(block_size: int = 5000) -> str:
    return f"""{merged_rows_cte()}, {_COLUMN_ORDER},
numbered AS (
  SELECT m.*, row_number() OVER (ORDER BY cols.p, m.line_no) AS ordinal
  FROM merged m JOIN cols ON cols.header = m.day_header),
blocks AS (
  SELECT line_no, day_header, CAST((ordinal - 1) // {block_size} + 1 AS BIGINT) AS batch_id,
         department, town, population, date, local_count, date_reported, national_count,
         national_cumulative
  FROM numbered)"""


ASSIGN_LOAD_BATCHES_SQL = f"WITH {_blocks_cte()} SELECT * FROM blocks"

QUARANTINE_INVALID_ROWS_SQL = f"""WITH {_blocks_cte()}
SELECT line_no, day_header, batch_id,
       CASE WHEN date IS NULL THEN 'quarantined' ELSE 'accepted' END AS status,
       CASE WHEN date IS NULL THEN 'bad_date' END AS reason
FROM blocks"""

QUARANTINE_FAILED_BATCHES_SQL = f"""WITH {_blocks_cte()}
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date IS NULL OR date_reported IS NULL) AS BIGINT) AS bad_rows,
       CASE WHEN count(*) FILTER (WHERE date IS NULL OR date_reported IS NULL) > 0
            THEN 'quarantined' ELSE 'accepted' END AS status
FROM blocks GROUP BY batch_id"""


_NEW_DIMENSIONS = f"""{merged_rows_cte()},
home AS (SELECT id FROM country WHERE name = 'Tierra Alta'),
new_departments AS (
  SELECT (SELECT coalesce(max(id), 0) FROM department)
         + row_number() OVER (ORDER BY name) AS id,
         name, (SELECT id FROM home) AS country_id
  FROM (SELECT DISTINCT department AS name FROM merged WHERE department IS NOT NULL) n
  WHERE name NOT IN (SELECT name FROM department)),
all_departments AS (SELECT id, name FROM department UNION ALL
                    SELECT id, name FROM new_departments),
pairs AS (SELECT m.department, m.town, min(m.population) AS population, d.id AS department_id
          FROM merged m JOIN all_departments d ON d.name = m.department
          GROUP BY m.department, m.town, d.id),
new_towns AS (
  SELECT (SELECT coalesce(max(id), 0) FROM town)
         + row_number() OVER (ORDER BY p.department_id, p.town) AS id,
         p.town AS name, p.population, p.department_id
  FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM town t
                    WHERE t.department_id = p.department_id AND t.name = p.town)),
all_towns AS (SELECT id, name, department_id FROM town UNION ALL
              SELECT id, name, department_id FROM new_towns)"""

BUILD_DEPARTMENTS_SQL = f"""WITH {_NEW_DIMENSIONS}
SELECT CAST(id AS BIGINT) AS id, name, CAST(country_id AS BIGINT) AS country_id
FROM new_departments"""

BUILD_TOWNS_SQL = f"""WITH {_NEW_DIMENSIONS}
SELECT CAST(id AS BIGINT) AS id, name, population, CAST(department_id AS BIGINT) AS department_id
FROM new_towns"""

BUILD_LOCAL_FACTS_SQL = f"""WITH {_NEW_DIMENSIONS},
facts AS (SELECT m.date, m.local_count AS number, t.id AS town_id
          FROM merged m
          JOIN all_departments d ON d.name = m.department
          JOIN all_towns t ON t.department_id = d.id AND t.name = m.town
          WHERE m.date IS NOT NULL)
SELECT date, number, CAST(town_id AS BIGINT) AS town_id FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM local_daily l WHERE l.date = f.date AND l.town_id = f.town_id)"""

BUILD_NATIONAL_FACTS_SQL = f"""WITH {merged_rows_cte()},
home AS (SELECT id FROM country WHERE name = 'Tierra Alta'),
days AS (SELECT DISTINCT date_reported AS date, national_count AS number,
                national_cumulative AS cumulative
         FROM merged WHERE date_reported IS NOT NULL)
SELECT date, number, cumulative, CAST((SELECT id FROM home) AS BIGINT) AS country_id FROM days
WHERE date NOT IN (SELECT date FROM national_daily
                   WHERE country_id = (SELECT id FROM home))"""


# Stored and merged rows by the names of their places, as ids are new for new places.
_STORED = """stored AS (
  SELECT f.date, d.name AS department, t.name AS town
  FROM local_daily f JOIN town t ON t.id = f.town_id JOIN department d ON d.id = t.department_id)"""

# How the rows of each load block end: blocks without a bad row load first, then every
# other row is tried by itself against what is stored by then.
RETRY_FAILED_BLOCKS_SQL = f"""WITH {_blocks_cte()}, {_STORED},
failed AS (
  SELECT batch_id FROM blocks GROUP BY batch_id
  HAVING count(*) FILTER (WHERE date IS NULL OR date_reported IS NULL) > 0),
first_pass AS (SELECT * FROM blocks WHERE batch_id NOT IN (SELECT batch_id FROM failed)),
places AS (
  SELECT department, town FROM first_pass
  UNION SELECT d.name, t.name FROM town t JOIN department d ON d.id = t.department_id),
after_first AS (SELECT * FROM stored UNION SELECT date, department, town FROM first_pass),
ended AS (
  SELECT batch_id, 1 AS attempt, CASE WHEN (date, department, town) IN (SELECT * FROM stored)
         THEN 'already_loaded' ELSE 'loaded' END AS outcome
  FROM first_pass
  UNION ALL
  SELECT batch_id, 2, CASE WHEN date IS NULL THEN 'bad_date'
         WHEN (department, town) NOT IN (SELECT * FROM places) THEN 'unknown_town'
         WHEN (date, department, town) IN (SELECT * FROM after_first) THEN 'already_loaded'
         ELSE 'loaded' END
  FROM blocks WHERE batch_id IN (SELECT batch_id FROM failed))
SELECT batch_id, CAST(max(attempt) AS INTEGER) AS attempts, count(*) AS rows,
       count(*) FILTER (WHERE outcome = 'loaded') AS loaded,
       count(*) FILTER (WHERE outcome = 'already_loaded') AS already_loaded,
       count(*) FILTER (WHERE outcome = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE outcome = 'unknown_town') AS unknown_town
FROM ended GROUP BY batch_id"""

# What each version of the warehouse holds when month after month is loaded.  A row's
# month is that of its date; places come with the first month that has a row of them.
LOAD_BY_MONTH_SQL = f"""WITH {merged_rows_cte()}, {_STORED},
dated AS (SELECT *, month(date) AS m FROM merged WHERE date IS NOT NULL),
home AS (SELECT id FROM country WHERE name = 'Tierra Alta'),
added AS (
  SELECT 'department' AS table_name, min(m) AS m, 0 AS number FROM dated
  WHERE department NOT IN (SELECT name FROM department) GROUP BY department
  UNION ALL
  SELECT 'town', min(m), 0 FROM dated WHERE (department, town) NOT IN (
    SELECT (d.name, t.name) FROM town t JOIN department d ON d.id = t.department_id) GROUP BY department, town
  UNION ALL
  SELECT 'local_daily', m, local_count FROM dated WHERE (date, department, town) NOT IN (SELECT * FROM stored)
  UNION ALL
  SELECT 'national_daily', min(m), min(national_count) FROM dated WHERE date_reported IS NOT NULL
  AND date NOT IN (SELECT date FROM national_daily WHERE country_id = (SELECT id FROM home)) GROUP BY date),
given AS (
  SELECT 'country' AS table_name, count(*) AS n, NULL AS total FROM country
  UNION ALL SELECT 'department', count(*), NULL FROM department
  UNION ALL SELECT 'town', count(*), NULL FROM town
  UNION ALL SELECT 'local_daily', count(*), coalesce(sum(number), 0) FROM local_daily
  UNION ALL SELECT 'national_daily', count(*), coalesce(sum(number), 0) FROM national_daily)
SELECT CAST(v.range AS INTEGER) AS version, g.table_name, CAST(any_value(g.n) + count(a.m) AS BIGINT) AS rows,
       CAST(any_value(g.total) + coalesce(sum(a.number), 0) AS BIGINT) AS total
FROM given g CROSS JOIN range(13) v LEFT JOIN added a ON a.table_name = g.table_name AND a.m <= v.range
GROUP BY v.range, g.table_name"""
