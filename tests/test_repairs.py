"""Repairs of a warehouse with places in several spellings, orphans and repeated facts."""

from __future__ import annotations

import os

from daytally import jobs
from daytally.plans.loading import integrity_check
from daytally.plans.repairs_sql import REPAIR_SQL
from fixtures import d
from oracle_compare import compare

# Made-up rows.  Country 3 repeats 1, department 12 repeats 10 from the other country row.
ROWS = {
    "country": [(3, "MONTE CLARO "), (4, "Rio Verde")],
    "department": [(10, "Norte", 1), (12, " norte", 3), (13, "Nórte", 1), (14, "Sur", 99), (15, "Este", None)],
    "town": [(20, "San José", 5, 12), (21, "san josé ", 6, 10), (22, "San Jose", 7, 10), (23, "Alto", 8, 14),
             (24, "Alto", 8, None)],
    "local_daily": [(d("2020-03-14"), 5, 20), (d("2020-03-14"), 7, 21), (d("2020-03-15"), 1, 21), (d("2020-03-15"), 1, 21),
                    (d("2020-03-14"), 2, 22), (d("2020-03-14"), 9, 23), (d("2020-03-14"), 9, None), (d("2020-03-14"), 9, 77)],
    "national_daily": [(d("2020-03-14"), 3, 8, 1), (d("2020-03-14"), 4, 8, 3), (d("2020-03-14"), 9, 7, 3),
                       (d("2020-03-14"), 1, 1, None)],
}


def test_loaded_and_repaired_warehouse_matches_reference_sql(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    assert compare(jobs.repair_warehouse(spark, folder), REPAIR_SQL, folder) == []
