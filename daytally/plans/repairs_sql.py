"""Reference SQL for the repaired warehouse, over the feeds and tables as views."""

from __future__ import annotations

from daytally.plans.loading_sql import (
    BUILD_DEPARTMENTS_SQL,
    BUILD_LOCAL_FACTS_SQL,
    BUILD_TOWNS_SQL,
)

_NAME = r"regexp_replace(lower(name), '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g')"

# Both feeds are loaded first.  Orphans drop out by the joins from the top down.
REPAIR_SQL = f"""WITH loaded_departments AS (SELECT * FROM department UNION ALL ({BUILD_DEPARTMENTS_SQL})),
loaded_towns AS (SELECT * FROM town UNION ALL ({BUILD_TOWNS_SQL})),
loaded_facts AS (SELECT * FROM local_daily UNION ALL ({BUILD_LOCAL_FACTS_SQL})),
departments AS (SELECT id, name, min(id) OVER (PARTITION BY {_NAME}) AS keeps
                FROM loaded_departments WHERE country_id IN (SELECT id FROM country)),
towns AS (SELECT t.id, d.keeps AS department_id, min(t.id) OVER (PARTITION BY d.keeps, {_NAME.replace('name)', 't.name)', 1)}) AS keeps
          FROM loaded_towns t JOIN departments d ON d.id = t.department_id),
united AS (SELECT t.department_id, t.keeps, f.date, count(*) AS facts, sum(f.number) AS deaths, max(f.number) AS number
           FROM loaded_facts f JOIN towns t ON t.id = f.town_id GROUP BY ALL),
facts AS (SELECT department_id, sum(facts) AS facts_before, count(*) AS facts_after, sum(deaths) AS deaths_before,
                 sum(number) AS deaths_after FROM united GROUP BY department_id),
places AS (SELECT department_id, count(*) AS towns_before, count(DISTINCT keeps) AS towns_after FROM towns GROUP BY department_id)
SELECT keeps AS department_id, arg_min(name, id) AS department, count(*) AS merged,
       coalesce(any_value(towns_before), 0) AS towns_before, coalesce(any_value(towns_after), 0) AS towns_after,
       CAST(coalesce(any_value(facts_before), 0) AS BIGINT) AS facts_before,
       CAST(coalesce(any_value(facts_after), 0) AS BIGINT) AS facts_after,
       CAST(coalesce(any_value(deaths_before), 0) AS BIGINT) AS deaths_before,
       CAST(coalesce(any_value(deaths_after), 0) AS BIGINT) AS deaths_after
FROM departments LEFT JOIN places p ON p.department_id = keeps LEFT JOIN facts f ON f.department_id = keeps
GROUP BY keeps"""
