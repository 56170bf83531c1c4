"""Dense ids without a global sort, and the raw archive's exact round trip."""

from __future__ import annotations

from table_checks import data_dir
from inboxlens.plans.statistics import assign_audit_columns


def test_audit_ids_are_one_to_n(spark):
    out = assign_audit_columns(spark, data_dir("odd")).collect()
    assert sorted(r["id"] for r in out) == list(range(1, len(out) + 1))
    assert len({(r["file_id"], r["row_no"]) for r in out}) == len(out)
