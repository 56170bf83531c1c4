"""Address repairs against comparing every pair of addresses (made up for the test), and mail pressure by hand."""

from __future__ import annotations

import datetime as dt

from inboxlens.plans.mailing import mail_pressure, mails_after_opt_out, suggest_address_repairs
from inboxlens.session import new_output_dir

EMAILS = ["ana@mail.mx", "Ana@mail.mx", "ana@mail.mx ", " ANA@MAIL.MX\n", "ana@@mail.mx", "anamail.mx", "bob@mail.mx", "rob@mail.mx",
          " ob@mail.mx", ".ob@mail.mx", "ána@@mail.mx", "@mail.mx", "a@mail.mx", "b@mail.mx", "", None, "x", "ob@mail.mx.", "é@" * 3000, "ana@@mail.mx"]


def one_edit(a: str, b: str) -> bool:
    """Whether ``a`` becomes ``b`` by at most one change, found by trying where they first differ."""
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a == b or a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]


def test_repairs_match_comparing_all_pairs(spark):
    root = new_output_dir(spark, "repairs")
    spark.createDataFrame([(e,) for e in EMAILS], "email string").write.parquet(f"{root}/report_rows.parquet")
    valid = {"ana@mail.mx", "bob@mail.mx", "rob@mail.mx", "a@mail.mx", "b@mail.mx"}
    expected = {}
    for email in set(EMAILS) - valid - {"Ana@mail.mx"}:
        own = (email or "").strip(" \t\r\n").lower()
        near = {v for v in valid if one_edit(own, v)} if email else set()
        expected[email] = (EMAILS.count(email), len(near), own if own in near else min(near) if len(near) == 1 else None)
    assert expected["ana@@mail.mx"] == (2, 1, "ana@mail.mx") and expected["@mail.mx"] == (1, 2, None)
    assert {r[0]: tuple(r)[1:] for r in suggest_address_repairs(spark, root).collect()} == expected


def test_pressure_and_opt_outs_by_hand(spark):
    root, start = new_output_dir(spark, "pressure"), dt.datetime(2025, 1, 1, 9)
    mail = lambda i, email, hours, opens=0, out=None: (
        i, email, None if hours is None else start + dt.timedelta(hours=hours), None, opens, None, 0, None, out, dt.date(2025, 1, 3))
    rows = [mail(1, "ana@mail.mx", 0, 1), mail(2, "ANA@mail.mx", 0, 1), mail(3, "ana@mail.mx", 0), mail(4, "ana@mail.mx", 720, 1),
            mail(5, "ana@mail.mx", 721, 0, "SI"), mail(6, "ana@mail.mx", None), mail(7, "bob@mail.mx", 60, 0, "SI"), mail(8, "bob@mail.mx", 62)]
    spark.createDataFrame(rows, "mail_id long, email string, sent_at timestamp_ntz, opened_at timestamp_ntz, opens long, "
                          "clicked_at timestamp_ntz, clicks long, badmail string, unsubscribed string, reported_on date"
                          ).write.parquet(f"{root}/mail_history.parquet")
    # Mails 1 and 2 are one; 3 was sent at the same time and doesn't count for it.
    assert sorted(tuple(r) for r in mail_pressure(spark, root).collect()) == [
        (0, 3, 1 / 3, 0.0, 1 / 3), (1, 2, 0.0, 0.0, 0.5), (2, 1, 1.0, 0.0, 0.0)]
    assert sorted((r.mail_id, r.days_after) for r in mails_after_opt_out(spark, root).collect()) == [(4, 28), (5, 28)]


def test_repairs_never_send_all_shortened_forms_to_every_task(spark):
    root = new_output_dir(spark, "repair-forms")
    spark.createDataFrame([(e,) for e in EMAILS], "email string").write.parquet(f"{root}/report_rows.parquet")
    repairs = suggest_address_repairs(spark, root)
    repairs.collect()
    plan = repairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    joins = [line for line in plan.splitlines() if "Join [form#" in line]
    assert joins and not [line for line in joins if "Broadcast" in line]
