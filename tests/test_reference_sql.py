"""Each trip query equals its reference SQL, run in DuckDB, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duckdb_result
from helpers import data_root
from tiered_etl.plans import  reports, silver, stored
from tiered_etl.plans import reference_sql as ref

# Jobs that store layers and return them read back; run on the odd tables only.
STORED_CASES = {
    "quarantine_write": (stored.quarantine_write, ref.QUARANTINE_WRITE),
    "validation_report_write": (stored.validation_report_write, ref.VALIDATION_REPORT_WRITE),
    "silver_write": (stored.silver_write, ref.SILVER_WRITE),
    "gold_write": (stored.gold_write, ref.GOLD_WRITE),
    "run_audit_record": (stored.run_audit_record, ref.RUN_AUDIT_RECORD),
}


@pytest.mark.parametrize("name", sorted(STORED_CASES))
def test_stored_layers_match_reference_sql(spark, name):
    root = os.path.join(data_root(), "odd")
    query, sql = STORED_CASES[name]
    assert_same(query(spark, root), duckdb_result(root, sql))
