"""Reference SQL for the dataset and its analyses.

Plain SQL over the warehouse tables registered as views under their own names.
It states each result the simple way (a window over all rows, a range join to
bins) so the distributed plans in :mod:`daytally.plans.dataset` and
:mod:`daytally.operators.stats` can be checked against it on small data.
Written for DuckDB.
"""

from __future__ import annotations

MEASURES = ("local_count", "national_count", "local_cumulative", "national_cumulative",
            "population")

DATASET_CTE = """
dataset AS (
  SELECT f.date, f.department, f.town, f.local_count, f.national_count,
         CAST(SUM(f.local_count) OVER (ORDER BY f.date) AS BIGINT) AS local_cumulative,
         f.national_cumulative, f.population
  FROM (
    SELECT l.date, d.name AS department, t.name AS town, l.number AS local_count,
           n.number AS national_count, n.cumulative AS national_cumulative, t.population
    FROM local_daily l
    JOIN national_daily n ON l.date = n.date
    JOIN town t ON l.town_id = t.id
    JOIN department d ON t.department_id = d.id
  ) f
)"""

TRIMMED_CTE = DATASET_CTE + """,
ranged AS (SELECT * FROM dataset WHERE local_count BETWEEN 5 AND 20),
fences AS (
  SELECT quantile_cont(population, 0.25) AS q1, quantile_cont(population, 0.75) AS q3
  FROM ranged),
trimmed AS (
  SELECT r.* FROM ranged r, fences f
  WHERE r.population BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1))"""


def _long(source: str, measures=MEASURES) -> str:
    return " UNION ALL ".join(
        f"SELECT '{m}' AS column_name, CAST({m} AS DOUBLE) AS x FROM {source}" for m in measures)


ANALYSIS_DATASET_SQL = f"WITH {DATASET_CTE} SELECT * FROM dataset"

TRIM_OUTLIERS_SQL = f"WITH {TRIMMED_CTE} SELECT * FROM trimmed"

LOCAL_RUNNING_TOTAL_SQL = f"""WITH {DATASET_CTE},
days AS (SELECT date, CAST(SUM(local_count) AS BIGINT) AS day_total FROM dataset GROUP BY date)
SELECT date, day_total,
       CAST(SUM(day_total) OVER (ORDER BY date) AS BIGINT) AS running_total
FROM days"""

HEAD_TAIL_ROWS_SQL = f"""WITH {DATASET_CTE},
ordered AS (
  SELECT *, row_number() OVER (ORDER BY date, department, town, local_count, national_count,
                                        national_cumulative, population) AS up,
            row_number() OVER (ORDER BY date DESC, department DESC, town DESC,
                                        local_count DESC, national_count DESC,
                                        national_cumulative DESC, population DESC) AS down
  FROM dataset)
SELECT 'head' AS part, CAST(up AS INTEGER) AS place, date, department, town, local_count,
       national_count, local_cumulative, national_cumulative, population
FROM ordered WHERE up <= 5
UNION ALL
SELECT 'tail', CAST(down AS INTEGER), date, department, town, local_count, national_count,
       local_cumulative, national_cumulative, population
FROM ordered WHERE down <= 5"""

_COLUMNS = (("date", "date", "qualitative"), ("department", "string", "qualitative"),
            ("town", "string", "qualitative"), ("local_count", "bigint", "quantitative"),
            ("national_count", "bigint", "quantitative"),
            ("local_cumulative", "bigint", "quantitative"),
            ("national_cumulative", "bigint", "quantitative"),
            ("population", "bigint", "quantitative"))

_PROFILE_ROWS = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, '{k}' AS kind, "
    f"CAST(count(*) AS BIGINT) AS rows, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, "
    f"CASE WHEN count(*) = 0 THEN NULL "
    f"ELSE (count(*) - count({c}))::DOUBLE / count(*) * 100 END AS null_pct FROM dataset"
    for i, (c, t, k) in enumerate(_COLUMNS))

PROFILE_INFO_SQL = f"""WITH {DATASET_CTE}, p AS ({_PROFILE_ROWS})
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, kind, rows, non_null FROM p"""

PROFILE_DISTINCT_SQL = f"""WITH {DATASET_CTE}, p AS ({_PROFILE_ROWS})
SELECT column_name, distinct_count FROM p"""

PROFILE_NULL_PCT_SQL = f"""WITH {DATASET_CTE}, p AS ({_PROFILE_ROWS})
SELECT column_name, null_pct FROM p"""

COLUMN_PROFILE_SQL = f"""WITH {DATASET_CTE}, p AS ({_PROFILE_ROWS})
SELECT column_name, data_type, kind, rows, non_null, distinct_count, null_pct FROM p"""

DESCRIBE_COLUMNS_SQL = f"""WITH {DATASET_CTE},
long AS ({_long('dataset')} UNION ALL
         SELECT 'date' AS column_name, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x FROM dataset)
SELECT column_name,
       CASE WHEN column_name = 'date' THEN 'date' ELSE 'bigint' END AS data_type,
       CAST(count(x) AS BIGINT) AS count, avg(x) AS mean,
       CASE WHEN column_name = 'date' THEN NULL ELSE stddev_samp(x) END AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM long GROUP BY column_name"""


def _skewness_sql(source_cte: str, source: str, measures) -> str:
    return f"""WITH {source_cte},
long AS ({_long(source, measures)}),
m AS (SELECT column_name, count(x) AS n, avg(x) AS mu FROM long GROUP BY column_name),
c AS (SELECT l.column_name, m.n, avg(power(l.x - m.mu, 2)) AS m2, avg(power(l.x - m.mu, 3)) AS m3
      FROM long l JOIN m USING (column_name) WHERE l.x IS NOT NULL
      GROUP BY l.column_name, m.n)
SELECT m.column_name, CAST(m.n AS BIGINT) AS n,
       CASE WHEN m.n < 3 THEN NULL WHEN c.m2 = 0 THEN 0.0
            ELSE sqrt(m.n * (m.n - 1.0)) / (m.n - 2.0) * c.m3 / power(c.m2, 1.5) END AS skewness
FROM m LEFT JOIN c USING (column_name)"""


SAMPLE_SKEWNESS_SQL = _skewness_sql(DATASET_CTE, "dataset", MEASURES)
TRIMMED_SKEWNESS_SQL = _skewness_sql(TRIMMED_CTE, "trimmed", ("local_count", "population"))

QUARTILE_FENCES_SQL = f"""WITH {DATASET_CTE},
long AS ({_long('dataset')}),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM long GROUP BY column_name)
SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q"""


def _histogram_sql(source_cte: str, source: str, measures) -> str:
    return f"""WITH {source_cte},
long AS ({_long(source, measures)}),
b0 AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM long WHERE x IS NOT NULL
       GROUP BY column_name),
b AS (SELECT column_name,
             CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
grid AS (SELECT column_name, CAST(k.bin AS INTEGER) AS bin,
                lo + (k.bin - 1) * ((hi - lo) / 10) AS bin_lo,
                lo + k.bin * ((hi - lo) / 10) AS bin_hi
         FROM b, range(1, 11) AS k(bin))
SELECT g.column_name, g.bin, g.bin_lo, g.bin_hi, CAST(count(l.x) AS BIGINT) AS n
FROM grid g LEFT JOIN long l
  ON l.column_name = g.column_name AND l.x >= g.bin_lo AND (l.x < g.bin_hi OR g.bin = 10)
GROUP BY g.column_name, g.bin, g.bin_lo, g.bin_hi"""


HISTOGRAM_SQL = _histogram_sql(DATASET_CTE, "dataset", MEASURES)
TRIMMED_HISTOGRAM_SQL = _histogram_sql(TRIMMED_CTE, "trimmed", ("local_count", "population"))


def _boxplot_sql(source_cte: str, source: str, measures) -> str:
    return f"""WITH {source_cte},
long AS ({_long(source, measures)}),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM long WHERE x IS NOT NULL GROUP BY column_name)
SELECT q.column_name, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(count(x) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1)
                              OR x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM long l JOIN q USING (column_name)
GROUP BY q.column_name, q.q1, q.median, q.q3"""


BOXPLOT_STATS_SQL = _boxplot_sql(DATASET_CTE, "dataset", MEASURES)
TRIMMED_BOXPLOT_STATS_SQL = _boxplot_sql(TRIMMED_CTE, "trimmed", ("local_count", "population"))

CORRELATION_MATRIX_SQL = f"""WITH {TRIMMED_CTE},
pairs AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS col_x, '{b}' AS col_y, "
    f"regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS sxy, "
    f"regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS sxx, "
    f"regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS syy FROM trimmed"
    for a in MEASURES for b in MEASURES)})
SELECT col_x, col_y,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr
FROM pairs"""

PAIRWISE_DENSITY_SQL = f"""WITH {TRIMMED_CTE},
b0 AS (SELECT {", ".join(f"min({m})::DOUBLE AS lo_{m}, max({m})::DOUBLE AS hi_{m}" for m in MEASURES)}
       FROM trimmed),
b AS (SELECT {", ".join(
    f"CASE WHEN lo_{m} = hi_{m} THEN lo_{m} - 0.5 ELSE lo_{m} END AS lo_{m}, "
    f"CASE WHEN lo_{m} = hi_{m} THEN hi_{m} + 0.5 ELSE hi_{m} END AS hi_{m}" for m in MEASURES)}
      FROM b0),
binned AS (SELECT {", ".join(
    f"CASE WHEN t.{m} IS NULL THEN NULL "
    f"ELSE (SELECT max(k.bin) FROM range(1, 11) AS k(bin) "
    f"WHERE t.{m} >= b.lo_{m} + (k.bin - 1) * ((b.hi_{m} - b.lo_{m}) / 10)) END AS bin_{m}"
    for m in MEASURES)}
    FROM trimmed t, b)
{" UNION ALL ".join(
    f"SELECT '{a}' AS col_x, '{c}' AS col_y, CAST(bin_{a} AS INTEGER) AS bin_x, "
    f"CAST(bin_{c} AS INTEGER) AS bin_y, CAST(count(*) AS BIGINT) AS n FROM binned "
    f"WHERE bin_{a} IS NOT NULL AND bin_{c} IS NOT NULL GROUP BY bin_{a}, bin_{c}"
    for a in MEASURES for c in MEASURES if a != c)}"""

GROUP_SIZE_SQL = f"""WITH {DATASET_CTE}
SELECT town, department, CAST(count(*) AS BIGINT) AS rows FROM dataset
WHERE town IS NOT NULL AND department IS NOT NULL GROUP BY town, department"""

DEPARTMENT_FREQUENCY_SQL = f"""WITH {DATASET_CTE},
c AS (SELECT department, count(*) AS rows FROM dataset WHERE department IS NOT NULL
      GROUP BY department)
SELECT department, CAST(rows AS BIGINT) AS rows,
       CAST(row_number() OVER (ORDER BY rows DESC, department) AS INTEGER) AS position FROM c"""

_TOP_GROUPS = """sizes AS (SELECT town, department, count(*) AS rows FROM dataset
                WHERE town IS NOT NULL AND department IS NOT NULL GROUP BY town, department),
top AS (SELECT *, row_number() OVER (ORDER BY rows DESC, town, department) AS position
        FROM sizes QUALIFY position <= 100)"""

TOP_GROUPS_BY_SIZE_SQL = f"""WITH {DATASET_CTE}, {_TOP_GROUPS}
SELECT CAST(position AS INTEGER) AS position, town, department, CAST(rows AS BIGINT) AS rows
FROM top"""

TOP_TOWN_FREQUENCIES_SQL = f"""WITH {DATASET_CTE}, {_TOP_GROUPS},
labels AS (SELECT town || ' - ' || department AS label, count(*) AS rows FROM dataset
           WHERE town IN (SELECT town FROM top) AND town IS NOT NULL AND department IS NOT NULL
           GROUP BY label)
SELECT label, CAST(rows AS BIGINT) AS rows,
       CAST(row_number() OVER (ORDER BY rows DESC, label) AS INTEGER) AS position FROM labels"""


def _means(key: str) -> str:
    return (f"SELECT {key}, " + ", ".join(f"avg({m}) AS mean_{m}" for m in MEASURES)
            + f" FROM trimmed WHERE {key} IS NOT NULL GROUP BY {key}")


TOWN_MEANS_SQL = f"WITH {TRIMMED_CTE} {_means('town')}"
DEPARTMENT_MEANS_SQL = f"WITH {TRIMMED_CTE} {_means('department')}"
DAILY_MEANS_SQL = f"WITH {TRIMMED_CTE} {_means('date')}"


def _ranking(key: str) -> str:
    long = " UNION ALL ".join(f"SELECT '{m}' AS measure, {key}, mean_{m} AS mean FROM means"
                              for m in MEASURES)
    return f"""WITH {TRIMMED_CTE}, means AS ({_means(key)}), long AS ({long})
SELECT measure, {key}, mean,
       CAST(row_number() OVER (PARTITION BY measure ORDER BY mean DESC NULLS LAST, {key})
            AS INTEGER) AS position
FROM long"""


TOWN_MEAN_RANKING_SQL = _ranking("town")
DEPARTMENT_MEAN_RANKING_SQL = _ranking("department")


def _top_cumulative(key: str) -> str:
    return f"""WITH r AS ({_ranking(key)})
SELECT measure, position, {key}, mean FROM r
WHERE measure IN ('local_cumulative', 'national_cumulative') AND position <= 10"""


TOP_TOWNS_BY_CUMULATIVE_MEAN_SQL = _top_cumulative("town")
TOP_DEPARTMENTS_BY_CUMULATIVE_MEAN_SQL = _top_cumulative("department")

DEPARTMENT_INCIDENCE_SQL = """
SELECT d.id AS department_id, d.name AS department, CAST(date_trunc('month', f.date) AS DATE) AS month,
       CAST(sum(f.number) AS BIGINT) AS deaths, CAST(any_value(p.population) AS BIGINT) AS population,
       CAST(sum(f.number) AS DOUBLE) / nullif(any_value(p.population), 0) * 100000 AS rate
FROM local_daily f JOIN town t ON f.town_id = t.id JOIN department d ON t.department_id = d.id
JOIN (SELECT department_id, sum(population) AS population FROM town GROUP BY department_id) p
  ON p.department_id = d.id
GROUP BY d.id, d.name, month"""
