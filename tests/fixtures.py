"""Small feeds and warehouses built by the tests.

All names and numbers here are made up for the tests.  The feeds hold one of
each awkward case: a repeated town, namesake towns in two departments, bad and
negative numbers, a digit in a name, null keys, a day column of another year,
repeated and misspelled national days, and lines of another country.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

TOWN_COLUMNS = ["line_no", "Departamento", "codigo_departamento", "Municipio",
                "codigo_municipio", "Poblacion", "d_3_14_2020", "d_3_15_2020", "d_3_16_2020",
                "d_1_1_2021"]

TOWN_LINES = [
    (1, "Norte", "1", "San José", "101", "1000", "5", "7", "1", "9"),
    (2, "Norte", "1", "San José", "101", "9999", "50", "50", "50", "50"),
    (3, "Norte", "1", "Río Alto", "102", "abc", "-3", "N/A", "2", "9"),
    (4, "Sur", "2", "San José", "201", "3000", "6.0", "1e1", "", "9"),
    (5, "Sur", "2", "Zona 4", "202", "500", "1", "1", "1", "1"),
    (6, None, "3", "El Llano", "301", "10", "1", "1", "1", "1"),
    (7, "Sur", "2", "NA", "203", "10", "1", "1", "1", "1"),
]

COUNTRY_COLUMNS = ["line_no", "Date_reported", "Country_code", "Country", "WHO_region",
                   "New_cases", "Cumulative_cases", "New_deaths", "Cumulative_deaths"]

COUNTRY_LINES = [
    (1, "3/14/2020", "RV", "Rio Verde", "AMRO", "1", "1", "99", "99"),
    (2, "3/14/2020", "MC", "Monte Claro", "AMRO", "1", "1", "12", "12"),
    (3, "3/14/2020", "MC", "Monte Claro", "AMRO", "1", "1", "77", "77"),
    (4, "ï»¿3/15/2020", "MC", "MONTE CLARO", "AMRO", "1", "1", "-4", "30"),
    (5, "bad", "MC", "Monte Claro", "AMRO", "1", "1", "1", "1"),
    (6, "", "MC", "Monte Claro", "AMRO", "1", "1", "1", "1"),
    (7, "1/1/2021", "MC", "Monte Claro", "AMRO", "1", "1", "1", "1"),
]

COUNTRY = "Monte Claro"


def town_feed(spark: SparkSession) -> DataFrame:
    schema = ", ".join(["line_no bigint"] + [f"{c} string" for c in TOWN_COLUMNS[1:]])
    return spark.createDataFrame(TOWN_LINES, schema)


def country_feed(spark: SparkSession) -> DataFrame:
    schema = ", ".join(["line_no bigint"] + [f"{c} string" for c in COUNTRY_COLUMNS[1:]])
    return spark.createDataFrame(COUNTRY_LINES, schema)


WAREHOUSE_SCHEMAS = {
    "country": "id bigint, name string",
    "department": "id bigint, name string, country_id bigint",
    "town": "id bigint, name string, population bigint, department_id bigint",
    "local_daily": "date date, number bigint, town_id bigint",
    "national_daily": "date date, number bigint, cumulative bigint, country_id bigint",
}


def empty_warehouse(spark: SparkSession, folder: str, country_rows=((1, COUNTRY),)) -> None:
    """Writes a warehouse holding only the country row."""
    from daytally.sources.tables import table_path

    for name, schema in WAREHOUSE_SCHEMAS.items():
        rows = list(country_rows) if name == "country" else []
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
