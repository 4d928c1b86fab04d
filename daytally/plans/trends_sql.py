"""Reference SQL for developments over time, over the feeds and warehouse tables as views."""

from __future__ import annotations

from daytally.plans.cleaning_sql import merged_rows_cte

# Every calendar day from a town's first fact on is written out, so a week is seven rows.
TOWN_PEAK_WEEKS_SQL = """WITH facts AS (
  SELECT town_id, date, sum(number) AS number FROM local_daily WHERE town_id IN (SELECT id FROM town) GROUP BY ALL),
spans AS (SELECT town_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM facts GROUP BY town_id),
days AS (SELECT town_id, date, coalesce(number, 0) AS number FROM spans LEFT JOIN facts USING (town_id, date)),
weeks AS (SELECT *, sum(number) OVER (PARTITION BY town_id ORDER BY date ROWS 6 PRECEDING) AS week FROM days),
worst AS (SELECT * FROM weeks QUALIFY row_number() OVER (PARTITION BY town_id ORDER BY week DESC, date) = 1),
totals AS (SELECT town_id, sum(number) AS deaths, min(date) FILTER (WHERE number > 0) AS first_death FROM days GROUP BY town_id)
SELECT t.id AS town_id, t.name AS town, d.name AS department, CAST(deaths AS BIGINT) AS deaths, first_death,
       CASE WHEN deaths > 0 THEN w.date END AS peak_end, CAST(w.week AS BIGINT) AS peak_deaths,
       CASE WHEN deaths > 0 THEN CAST(w.week AS DOUBLE) / deaths END AS peak_share
FROM totals JOIN worst w USING (town_id) JOIN town t ON t.id = town_id LEFT JOIN department d ON d.id = t.department_id"""

DEPARTMENT_DELAY_SQL = """WITH local AS (
  SELECT d.id AS department_id, d.name AS department, f.date, sum(f.number) AS deaths
  FROM local_daily f JOIN town t ON t.id = f.town_id JOIN department d ON d.id = t.department_id GROUP BY ALL),
national AS (SELECT date, max(number) AS number FROM national_daily
             WHERE country_id IN (SELECT id FROM country WHERE name = 'Tierra Alta') GROUP BY date),
delays AS (SELECT unnest(range(-21, 22))::INTEGER AS delay),
compared AS (
  SELECT department_id, delay, any_value(department) AS department, count(n.number) AS pairs,
         CASE WHEN min(deaths) FILTER (WHERE n.number IS NOT NULL) < max(deaths) FILTER (WHERE n.number IS NOT NULL)
               AND min(n.number) < max(n.number) THEN corr(deaths, n.number) END AS corr
  FROM local CROSS JOIN delays LEFT JOIN national n ON n.date = local.date - delay GROUP BY department_id, delay)
SELECT *, corr IS NOT NULL AND row_number() OVER (
         PARTITION BY department_id ORDER BY round(corr, 6) DESC NULLS LAST, abs(delay), delay) = 1 AS best
FROM compared"""

COMPARE_SOURCES_SQL = f"""WITH {merged_rows_cte()},
per_line AS (SELECT line_no, date, max(local_count) AS number FROM local WHERE date IS NOT NULL GROUP BY ALL),
per_day AS (SELECT date, CAST(sum(number) AS BIGINT) AS local_count FROM per_line GROUP BY date),
both_sources AS (SELECT coalesce(date, d) AS date, local_count, national_count, national_cumulative
                 FROM per_day FULL JOIN national ON date = d),
summed AS (SELECT *, CAST(coalesce(sum(local_count) OVER (ORDER BY date), 0) AS BIGINT) AS local_cumulative,
                  CAST(coalesce(sum(national_count) OVER (ORDER BY date), 0) AS BIGINT) AS national_running
           FROM both_sources)
SELECT date, local_count, national_count, local_count - national_count AS gap, local_cumulative, national_cumulative,
       national_running, national_cumulative - national_running AS cumulative_error
FROM summed"""
