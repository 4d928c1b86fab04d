"""Runnable jobs: each reads the project's tables from a folder and returns a
DataFrame.

``tables_dir`` holds one Parquet table per name (``<name>.parquet``): the raw
feeds ``town_feed`` and ``country_feed``, the warehouse tables ``country``,
``department``, ``town``, ``local_daily`` and ``national_daily``, and the earlier
load's ``rejected_rows``.  Jobs that write (quarantine tables, persisted
intermediate rows) write under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import rankings, stats
from daytally.operators.ordering import top_k
from daytally.plans import cleaning, corrections, dataset, loading, loads, repairs, trends
from daytally.sources.tables import ensure_checkpoint_dir, persist_once, persist_table, read_table, work_dir
from daytally.sources.warehouse import Warehouse

# The project's home country and study year: the town feed and the warehouse
# belong to this country.
HOME_COUNTRY = "Tierra Alta"
STUDY_YEAR = 2020
BLOCK_SIZE = 5000
TOP_GROUPS = 100
TOP_MEANS = 10
CUMULATIVE_MEASURES = ("local_cumulative", "national_cumulative")
TRIMMED_MEASURES = ("local_count", "population")


def _dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset.analysis_dataset(
        *[read_table(spark, tables_dir, t)
          for t in ("local_daily", "national_daily", "town", "department")])


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset.dataset_measures(
        *[read_table(spark, tables_dir, t)
          for t in ("local_daily", "national_daily", "town", "department")])


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset's rows without the running total, for jobs that only count them."""
    return dataset.dataset_facts(
        *[read_table(spark, tables_dir, t)
          for t in ("local_daily", "national_daily", "town", "department")])


def _national(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.read_national_feed(read_table(spark, tables_dir, "country_feed"))


def _town_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "town_feed")


# ---------------------------------------------------------------- dataset


def analysis_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored town fact on a day with a national fact: both counts, the
    running local total over all towns, and the population."""
    return _dataset(spark, tables_dir)


def trim_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset with local counts 5..20 and population inside the 1.5 IQR
    fences, written once to the shared folder for all analyses of a run."""
    return persist_once(spark, dataset.trim_outliers(_dataset(spark, tables_dir)), "trimmed")


def local_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily total of the dataset's local counts and its running total."""
    return dataset.local_running_total(
        *[read_table(spark, tables_dir, t)
          for t in ("local_daily", "national_daily", "town", "department")])


def head_tail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last five dataset rows in a total order over all columns."""
    ds = _dataset(spark, tables_dir)
    keys = ["date", "department", "town", "local_count", "national_count",
            "national_cumulative", "population"]
    head = top_k(ds, [F.asc(k) for k in keys], 5, "place").withColumn("part", F.lit("head"))
    tail = top_k(ds, [F.desc(k) for k in keys], 5, "place").withColumn("part", F.lit("tail"))
    cols = ["part", F.col("place").cast("int").alias("place"), *dataset.DATASET_COLUMNS]
    return head.select(*cols).unionByName(tail.select(*cols))


# ---------------------------------------------------------------- profiles


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, kind, counts, distinct values and null share per dataset column."""
    return stats.column_profile(_dataset(spark, tables_dir)).select(
        "column_name", "data_type", "kind", "rows", "non_null", "distinct_count", "null_pct")


def profile_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, type, kind, row count and non-null count per dataset column."""
    return stats.column_profile(_dataset(spark, tables_dir), with_distinct=False).select(
        "position", "column_name", "data_type", "kind", "rows", "non_null")


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values per dataset column."""
    return stats.column_profile(_dataset(spark, tables_dir)).select(
        "column_name", "distinct_count")


def profile_null_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of nulls per dataset column."""
    return stats.column_profile(_dataset(spark, tables_dir), with_distinct=False).select(
        "column_name", "null_pct")


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct estimates per dataset column (about 1% error)."""
    return stats.approx_distinct_profile(_dataset(spark, tables_dir), rsd=0.01)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max per measure and the date."""
    return stats.describe(_measures(spark, tables_dir), dataset.MEASURES, day_columns=["date"])


def sample_skewness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias-adjusted skewness per measure."""
    return stats.sample_skewness(_dataset(spark, tables_dir), dataset.MEASURES)


def quartile_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, IQR and 1.5 IQR fences per measure."""
    return stats.quartile_fences(_dataset(spark, tables_dir), dataset.MEASURES)


def approx_quartile_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles within 0.01% rank error, in fixed memory, and their fences."""
    return stats.quartile_fences(_dataset(spark, tables_dir), dataset.MEASURES, approx=True)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins per measure, empty bins included."""
    return stats.histogram(_dataset(spark, tables_dir), dataset.MEASURES, 10)


def boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per measure."""
    return stats.boxplot_stats(_measures(spark, tables_dir), dataset.MEASURES)


# ---------------------------------------------------------------- trimmed analyses


def trimmed_skewness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness of local counts and population after trimming."""
    return stats.sample_skewness(trim_outliers(spark, tables_dir), TRIMMED_MEASURES)


def trimmed_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histograms of local counts and population after trimming."""
    return stats.histogram(trim_outliers(spark, tables_dir), TRIMMED_MEASURES, 10)


def trimmed_boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot summaries of local counts and population after trimming."""
    return stats.boxplot_stats(trim_outliers(spark, tables_dir), TRIMMED_MEASURES)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of the five measures over the trimmed rows."""
    return stats.correlation_matrix(trim_outliers(spark, tables_dir), dataset.MEASURES).drop("n")


def pairwise_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint bin counts of every ordered pair of measures over the trimmed rows."""
    return stats.pairwise_density(trim_outliers(spark, tables_dir), dataset.MEASURES, 10)


def town_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure per town name (namesakes merged) over trimmed rows."""
    return rankings.group_means(trim_outliers(spark, tables_dir), "town", dataset.MEASURES)


def department_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly deaths per 100,000 inhabitants and department."""
    return dataset.department_incidence(
        *[read_table(spark, tables_dir, t) for t in ("local_daily", "town", "department")])


def department_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each department's daily deaths follow the national ones, for every delay of
    up to three weeks either way."""
    return trends.department_delay(
        *[read_table(spark, tables_dir, t) for t in ("local_daily", "national_daily", "country", "town", "department")],
        HOME_COUNTRY)


def town_peak_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each town's first day with deaths and its worst seven days."""
    return trends.town_peak_weeks(*[read_table(spark, tables_dir, t) for t in ("local_daily", "town", "department")])


def department_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure per department over trimmed rows."""
    return rankings.group_means(trim_outliers(spark, tables_dir), "department", dataset.MEASURES)


def daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure per date over trimmed rows, across all places."""
    return rankings.group_means(trim_outliers(spark, tables_dir), "date", dataset.MEASURES)


def town_mean_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every town ranked by its mean of each measure, highest first."""
    return rankings.mean_ranking(town_means(spark, tables_dir), "town", dataset.MEASURES)


def department_mean_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every department ranked by its mean of each measure, highest first."""
    return rankings.mean_ranking(department_means(spark, tables_dir), "department",
                                 dataset.MEASURES)


def top_towns_by_cumulative_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten towns with the highest mean of each cumulative measure."""
    return rankings.top_by_mean(town_means(spark, tables_dir), "town", CUMULATIVE_MEASURES,
                                TOP_MEANS)


def top_departments_by_cumulative_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten departments with the highest mean of each cumulative measure."""
    return rankings.top_by_mean(department_means(spark, tables_dir), "department",
                                CUMULATIVE_MEASURES, TOP_MEANS)


# ---------------------------------------------------------------- frequencies


def group_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset rows per (town, department)."""
    return rankings.group_size(_facts(spark, tables_dir), ["town", "department"])


def department_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset rows per department, most frequent first."""
    return rankings.ranked_counts(_facts(spark, tables_dir), "department").select(
        "department", "rows", "position")


def top_groups_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 largest (town, department) groups."""
    return rankings.top_groups(_facts(spark, tables_dir), ["town", "department"], TOP_GROUPS)


def top_town_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per 'town - department' label for towns named among the top groups."""
    return rankings.top_town_frequencies(_facts(spark, tables_dir), TOP_GROUPS)


# ---------------------------------------------------------------- feeds


def read_national_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The national feed as text with clean headers, BOMs removed, NA nulled."""
    return _national(spark, tables_dir)


def clean_local_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned town feed, one row per kept line and 2020 day column."""
    return cleaning.clean_local_feed(_town_feed(spark, tables_dir), str(STUDY_YEAR))


def clean_national_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home country's cleaned national series for the study year."""
    return cleaning.clean_national_feed(_national(spark, tables_dir), HOME_COUNTRY, STUDY_YEAR)


def clean_national_all_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The national rules applied to every country at once."""
    return cleaning.clean_national_all_countries(_national(spark, tables_dir), STUDY_YEAR)


def merge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cleaned town-day with that day's national figures,
    written once to the shared folder for batching, validation and loading."""
    return persist_once(spark, loading.merge_sources(
        _town_feed(spark, tables_dir), read_table(spark, tables_dir, "country_feed"),
        HOME_COUNTRY, STUDY_YEAR), "merged", HOME_COUNTRY, STUDY_YEAR)


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' deaths day by day, how far they differ, and whether the reported national
    total fits its daily figures."""
    return trends.compare_sources(*_feeds(spark, tables_dir), HOME_COUNTRY, STUDY_YEAR)


def forecast_department_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast deaths per department and month, beside what the feed then reported."""
    return trends.forecast_department_deaths(_town_feed(spark, tables_dir), STUDY_YEAR)


def local_feed_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification of every town-feed header (read from the table's schema)."""
    feed = _town_feed(spark, tables_dir)
    return spark.createDataFrame(cleaning.header_audit_rows(feed, str(STUDY_YEAR)),
                                 cleaning.HEADER_AUDIT_SCHEMA)


def local_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Town-feed lines cleaning drops, with the first failed rule, written to a
    quarantine table and read back from it."""
    rejects = cleaning.local_feed_rejects(_town_feed(spark, tables_dir))
    path = f"{work_dir(spark, 'quarantine')}/local_feed_rejects"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def national_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-country national lines cleaning drops, with the first failed rule,
    written to a quarantine table and read back from it."""
    rejects = cleaning.national_feed_rejects(_national(spark, tables_dir), HOME_COUNTRY,
                                             STUDY_YEAR)
    path = f"{work_dir(spark, 'quarantine')}/national_feed_rejects"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def local_feed_cell_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How cleaning treats each population and day cell of kept lines."""
    return cleaning.local_feed_cell_audit(_town_feed(spark, tables_dir), str(STUDY_YEAR))


def raw_feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled cells, missing-value tokens and distinct values per raw column."""
    return cleaning.raw_feed_profile(
        {"town_feed": _town_feed(spark, tables_dir),
         "country_feed": read_table(spark, tables_dir, "country_feed")},
        {"country_feed": True})


# ---------------------------------------------------------------- load blocks and new rows


def _staged(spark: SparkSession, tables_dir: str) -> loading.StagedFeeds:
    ensure_checkpoint_dir(spark)
    return loading.stage_feeds(_town_feed(spark, tables_dir), read_table(spark, tables_dir, "country_feed"),
                               HOME_COUNTRY, STUDY_YEAR, BLOCK_SIZE)


def assign_load_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows in load order, cut into blocks of 5000."""
    return loading.load_rows(_staged(spark, tables_dir)).drop("ordinal")


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-scope validation; quarantined rows are written to a quarantine table
    with attempt 1 and their reason."""
    staged = _staged(spark, tables_dir)
    loading.load_rows(staged, [day for day in staged.days if not day.date]).select(
        "batch_id", F.lit(1).alias("attempt"), F.lit("bad_date").alias("reason"), *loading.MERGED_COLUMNS
    ).write.parquet(f"{work_dir(spark, 'quarantine')}/invalid_rows")
    return loading.quarantine_invalid_rows(loading.load_rows(staged))


def quarantine_failed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block-scope validation; every row of a quarantined block is written to a
    quarantine table."""
    staged = _staged(spark, tables_dir)
    loading.failed_rows(staged).select(
        "batch_id", F.lit(1).alias("attempt"), "reason", *loading.MERGED_COLUMNS
    ).write.parquet(f"{work_dir(spark, 'quarantine')}/failed_batches")
    return loading.quarantine_failed_batches(staged)


def _new_departments(spark: SparkSession, tables_dir: str, lines: DataFrame) -> DataFrame:
    return loading.build_departments(lines, read_table(spark, tables_dir, "department"),
                                     read_table(spark, tables_dir, "country"), HOME_COUNTRY)


def build_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New department rows for department names of the town feed that the warehouse lacks."""
    return _new_departments(spark, tables_dir,
                            cleaning.town_keys(_town_feed(spark, tables_dir), str(STUDY_YEAR)))


def build_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New town rows for (department, town) pairs of the town feed that the warehouse lacks."""
    lines = persist_table(
        spark, cleaning.town_keys(_town_feed(spark, tables_dir), str(STUDY_YEAR)), "town-keys")
    return loading.build_towns(lines, read_table(spark, tables_dir, "department"),
                               _new_departments(spark, tables_dir, lines),
                               read_table(spark, tables_dir, "town"))


def build_local_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New local facts for cleaned town-days whose (date, town) is not stored yet."""
    feed = _town_feed(spark, tables_dir)
    department = read_table(spark, tables_dir, "department")
    town = read_table(spark, tables_dir, "town")
    keys = persist_table(spark, cleaning.town_keys(feed, str(STUDY_YEAR)), "town-keys")
    new_deps = _new_departments(spark, tables_dir, keys).checkpoint()
    new_towns = loading.build_towns(keys, department, new_deps, town)
    all_deps = department.select("id", "name").unionByName(new_deps.select("id", "name"))
    all_towns = town.select("id", "name", "department_id").unionByName(
        new_towns.select("id", "name", "department_id"))
    # Each line gets its town id before it fans out into one row per day.
    lines, days = cleaning.kept_town_lines(feed, str(STUDY_YEAR), packed=True)
    ids = persist_table(spark, loading.resolve_town_ids(keys, all_deps, all_towns).select(
        "line_no", "town_id"), "town-ids")
    counts = cleaning.town_days(cleaning.join_packed(lines, ids), days, ["town_id"]).withColumnRenamed(
        "count", "local_count")
    return loading.build_local_facts(counts, read_table(spark, tables_dir, "local_daily"))


def build_national_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New national facts for the town feed's days that the warehouse lacks."""
    feed = _town_feed(spark, tables_dir)
    lines, days = cleaning.kept_town_lines(feed, str(STUDY_YEAR))
    any_line = lines.select("line_no").limit(1).agg(F.count(F.lit(1)) > 0).scalar()
    national = loading.national_figures(cleaning.clean_national_feed(
        _national(spark, tables_dir), HOME_COUNTRY, STUDY_YEAR))
    reported = national.where(F.col("date_reported").isin([d.date for d in days if d.date]) & any_line)
    return loading.build_national_facts(reported, read_table(spark, tables_dir, "national_daily"),
                                        read_table(spark, tables_dir, "country"), HOME_COUNTRY)


# ---------------------------------------------------------------- loads


def _warehouse(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> Warehouse:
    """A warehouse over the given tables.  Changes go to the shared folder; the given
    files stay as they are."""
    return loads.open_tables(spark, work_dir(spark, "warehouse"), tables_dir, quarantine)


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _town_feed(spark, tables_dir), read_table(spark, tables_dir, "country_feed")


def _settings(scope: str = "row") -> loads.LoadSettings:
    return loads.LoadSettings(HOME_COUNTRY, STUDY_YEAR, BLOCK_SIZE, scope)


def etl_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads both feeds into the warehouse; rows appended per table."""
    return loads.load_feeds(*_feeds(spark, tables_dir), _warehouse(spark, tables_dir), _settings())


def etl_batch_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same load, setting aside every block that holds a bad row."""
    return loads.load_feeds(*_feeds(spark, tables_dir), _warehouse(spark, tables_dir), _settings("batch"))


def etl_rerun_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads both feeds twice and reports the second load, which adds nothing but the rows
    it sets aside again."""
    warehouse = _warehouse(spark, tables_dir)
    loads.load_feeds(*_feeds(spark, tables_dir), warehouse, _settings())
    return loads.load_feeds(*_feeds(spark, tables_dir), warehouse, _settings())


def etl_retry_failed_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the blocks without a bad row, then retries each row of the others; how the
    rows of every block ended."""
    return loads.load_and_retry(*_feeds(spark, tables_dir), _warehouse(spark, tables_dir), _settings("batch"))


def load_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads both feeds month by month; what readers see in each version."""
    warehouse = _warehouse(spark, tables_dir)
    versions = loads.load_by_month(*_feeds(spark, tables_dir), warehouse, _settings())
    return loads.version_report(warehouse, [0, *versions])


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrects stored populations and daily counts from the town feed; the change per
    town."""
    return corrections.refresh_towns(_town_feed(spark, tables_dir), _warehouse(spark, tables_dir), STUDY_YEAR)


def repair_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads both feeds, then unites places stored under several spellings and removes
    orphans and repeated facts; what changed per department."""
    warehouse = _warehouse(spark, tables_dir)
    loads.load_feeds(*_feeds(spark, tables_dir), warehouse, _settings())
    return repairs.repair(warehouse)


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retries the rows an earlier load set aside, and stores those that fit now."""
    ensure_checkpoint_dir(spark)
    change = _warehouse(spark, tables_dir, "rejected_rows").begin()
    statuses = loads.retry_set_aside(change, HOME_COUNTRY)
    change.publish()
    return statuses.select("reject_id", "attempt", "status", "reason", "town_id")


def study_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads both feeds, then correlates the measures of the loaded warehouse's trimmed
    dataset."""
    warehouse = _warehouse(spark, tables_dir)
    loads.load_feeds(*_feeds(spark, tables_dir), warehouse, _settings())
    loaded = dataset.analysis_dataset(*warehouse.tables("local_daily", "national_daily", "town", "department"))
    return stats.correlation_matrix(persist_table(spark, dataset.trim_outliers(loaded), "trimmed"), dataset.MEASURES)


# ---------------------------------------------------------------- warehouse state


def replay_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of retrying the earlier load's rejected rows against the stored
    dimensions, without writing."""
    return _replayed(spark, tables_dir).select("reject_id", "attempt", "status", "reason",
                                               "town_id")


def _replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.replay_statuses(read_table(spark, tables_dir, "rejected_rows"),
                                   read_table(spark, tables_dir, "department"),
                                   read_table(spark, tables_dir, "town"),
                                   read_table(spark, tables_dir, "local_daily"))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks and rows per load attempt and outcome."""
    ensure_checkpoint_dir(spark)
    statuses = _replayed(spark, tables_dir).checkpoint()
    return loading.load_audit(read_table(spark, tables_dir, "rejected_rows"), statuses)


def warehouse_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate natural keys, orphaned rows and duplicate facts, one count per check."""
    return loading.integrity_check(*[read_table(spark, tables_dir, t)
                                     for t in ("country", "department", "town", "local_daily",
                                               "national_daily")])


# ---------------------------------------------------------------- relational database


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
JDBC_PARTITION_COLUMNS = {"local_daily": "town_id", "national_daily": "number",
                          "town": "id", "department": "id"}


def jdbc_dataset_scan(spark: SparkSession, tables_dir: str, url: str | None = None,
                      properties: dict | None = None, partitions: int = 8) -> DataFrame:
    """The analysis dataset built from warehouse tables held in a relational
    database: the four tables are written over JDBC, read back in parallel
    ranges, and joined in Spark.

    Without ``url`` an in-process Derby database is used; it lives in the
    driver's JVM, so on a cluster pass the URL of a database every executor can
    reach.
    """
    if url is None:
        url = f"jdbc:derby:memory:{work_dir(spark, 'jdbc').rsplit('/', 1)[-1]};create=true"
        properties = {"driver": DERBY_DRIVER}
    from daytally.sources.jdbc import read_table_jdbc, write_table_jdbc
    frames = {}
    for name, column in JDBC_PARTITION_COLUMNS.items():
        local = read_table(spark, tables_dir, name)
        write_table_jdbc(local, url, name, properties)
        frames[name] = read_table_jdbc(spark, url, name, properties, column, partitions,
                                       schema=local.schema)
    return dataset.analysis_dataset(frames["local_daily"], frames["national_daily"],
                                    frames["town"], frames["department"])
