"""Retention and clicks by link against results worked out by hand (made-up mails)."""

from __future__ import annotations

import datetime as dt

from builders import report, write_tables
from inboxlens.plans.habits import clicks_by_link, visitor_retention


def line(email: str, sent: str, opened: str = "-", links: str = "-") -> str:
    return f'{email},1.5,x,x,{sent},{opened},0,0,-,0,0,"{links}",-,-,-'


def test_by_hand(spark):
    day = dt.date(2024, 3, 15)
    one, first = report(1, "report_1.txt", day, [
        line("ana@mail.mx", "05/01/2024 09:00", "06/01/2024 10:00", " l1 ,l2,l1,,"),
        line("ana@mail.mx", "05/02/2024 09:00", "06/03/2024 10:00", "l1"),
        line("ana@mail.mx", "-", "07/03/2024 10:00", "L1, "),
        line("bob@mail.mx", "31/01/2024 09:00", "01/12/2023 10:00", "l1"),
        line("eva@mail.mx", "-", "06/03/2024 10:00", " , "),
        line("-", "05/02/2024 09:00", links="l1"),
    ])
    two, second = report(2, "report_2.txt", day, [line("ida@mail.mx", "05/12/2023 09:00", "01/01/2024 00:00")])
    root = write_tables(spark, [one, two], first + second)
    january, december = dt.date(2024, 1, 1), dt.date(2023, 12, 1)
    assert {tuple(r) for r in visitor_retention(spark, root).collect()} == {
        (january, 0, 2, 1, 0.5), (january, 2, 2, 1, 0.5), (december, 1, 1, 1, 1.0)}
    assert {tuple(r) for r in clicks_by_link(spark, root).collect()} == {
        (1, "l1", 4, 2, 0.8), (1, "l2", 1, 1, 0.2), (1, "L1", 1, 1, 0.2)}
