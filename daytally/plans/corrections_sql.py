"""Reference SQL for corrections of the warehouse, over the feeds and tables as views."""

from __future__ import annotations

from daytally.plans.cleaning_sql import _count, _header_date, _na, _outcome, _town_lines_cte

# The change per stored town when populations and daily counts follow the town feed.
REFRESH_TOWNS_SQL = f"""WITH {_town_lines_cte()},
headers AS (SELECT name AS day_header, cid, {_header_date('name')} AS date
            FROM pragma_table_info('town_feed') WHERE contains(name, '2020')),
valid_cells AS (
  SELECT department, town, date, {_count(_na('raw'))} AS count, cid
  FROM cells JOIN headers USING (day_header)
  WHERE date IS NOT NULL AND {_outcome(_na('raw'))} = 'valid'
  QUALIFY row_number() OVER (PARTITION BY department, town, date ORDER BY cid) = 1),
places AS (
  SELECT t.id AS town_id, k.line_no IS NOT NULL AS in_feed, t.population AS population_before,
         CASE WHEN {_outcome(_na('k.poblacion'))} = 'valid' THEN {_count(_na('k.poblacion'))}
              ELSE t.population END AS population_after, d.name AS department, t.name AS town
  FROM town t LEFT JOIN department d ON d.id = t.department_id
  LEFT JOIN kept k ON k.department = d.name AND k.town = t.name),
facts AS (
  SELECT f.town_id, f.number, coalesce(v.count, f.number) AS corrected
  FROM local_daily f JOIN places p USING (town_id)
  LEFT JOIN valid_cells v ON v.department = p.department AND v.town = p.town AND v.date = f.date)
SELECT p.town_id, any_value(in_feed) AS in_feed, any_value(population_before) AS population_before,
       any_value(population_after) AS population_after, count(f.town_id) AS facts,
       count(*) FILTER (WHERE f.number <> f.corrected) AS facts_changed,
       CAST(coalesce(sum(f.number), 0) AS BIGINT) AS total_before,
       CAST(coalesce(sum(f.corrected), 0) AS BIGINT) AS total_after
FROM places p LEFT JOIN facts f ON f.town_id = p.town_id GROUP BY p.town_id"""
