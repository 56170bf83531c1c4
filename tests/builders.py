"""Small input tables written by the tests themselves (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import types as T

CELLS = ("email", "jyv", "badmail", "baja", "fecha_envio", "fecha_open", "opens", "opens_virales",
         "fecha_click", "clicks", "clicks_virales", "links", "ips", "navegadores", "plataformas")
HEADER = ["email", "jyv", "Badmail", "Baja", "Fecha envio", "Fecha open", "Opens", "Opens virales",
          "Fecha click", "Clicks", "Clicks virales", "Links", "IPs", "Navegadores", "Plataformas"]

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("fetched_on", T.DateType()), T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("header", T.ArrayType(T.StringType())),
])
ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CELLS]
    + [T.StructField("extra", T.ArrayType(T.StringType()))])
STATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("first_visit", T.TimestampNTZType()), T.StructField("last_visit", T.TimestampNTZType()),
    T.StructField("total_visits", T.LongType()), T.StructField("year_visits", T.LongType()),
    T.StructField("month_visits", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("as_of", T.DateType()),
    T.StructField("file_name", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()), T.StructField("loaded_at", T.TimestampNTZType()),
])
DOMAINS_SCHEMA = T.StructType([
    T.StructField("domain", T.StringType()), T.StructField("deliverable", T.BooleanType()),
    T.StructField("checked_at", T.TimestampNTZType()),
])


def split_line(line: str) -> list[str]:
    """Comma-separated fields with double-quoted spans kept whole (the delivered lines are simple)."""
    out, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def report(file_id: int, name: str, fetched_on: dt.date, lines: list[str], header=None, size=None):
    """A delivered file: its manifest row and its data rows, fields positional as delivered."""
    header = HEADER if header is None else header
    rows = []
    for i, line in enumerate(lines, 1):
        fields = split_line(line)
        cells = fields[:15] + [None] * (15 - min(15, len(fields)))
        rows.append((file_id, i, *cells, fields[15:]))
    modified = dt.datetime.combine(fetched_on, dt.time(1, 0)) + dt.timedelta(seconds=file_id)
    size = size if size is not None else 100 + sum(len(x) for x in lines)
    return (file_id, name, fetched_on, modified, size, header), rows


def write_tables(spark: SparkSession, files: list, rows: list, state: list | None = None,
                 ledger: list | None = None, domains: list | None = None) -> str:
    """Write the five input tables to a fresh folder and return it."""
    root = tempfile.mkdtemp(prefix="run-")
    parts = {
        "report_files": (files, FILES_SCHEMA), "report_rows": (rows, ROWS_SCHEMA),
        "visitor_state": (state or [], STATE_SCHEMA), "load_ledger": (ledger or [], LEDGER_SCHEMA),
        "mail_domains": (domains or [], DOMAINS_SCHEMA),
    }
    for name, (data, schema) in parts.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def golden_files():
    """The three small reports of the worked example (made-up addresses and values)."""
    f1, r1 = report(1, "report_1.txt", dt.date(2024, 3, 15), [
        "ana@mail.mx,,HARD,SI,05/03/2024 09:00,05/03/2024 10:30,2,0,05/03/2024 10:35,1,0,l1,10.0.0.1,Chrome,Windows",
        "ana@mail.mx,1.5,,,10/03/2023 08:00,-,0,0,-,0,0,-,-,-,-",
        "bob@mail.mx,,,,20/01/2024 12:00,21/01/2024 07:15,1,1,-,0,0,-,10.0.0.2,Firefox,Android",
        "no-at-sign.mx,,,,01/03/2024 09:00,-,0,0,-,0,0,-,-,-,-",
    ])
    f2, r2 = report(2, "report_2.txt", dt.date(2024, 3, 15), [
        "bob@mail.mx,,SOFT,SI,2/1/2024 6:05,-,0,0,-,0,0,-,-,-,-",
        'eva@mail.mx,,,,-,14/03/2024 18:00,1,0,14/03/2024 18:02,3,1,"l1,l2",10.0.0.3,Safari,iOS',
    ])
    f3, r3 = report(3, "report_3.txt", dt.date(2024, 4, 2), [
        "ana@mail.mx,,SOFT,SI,01/02/2023 07:00,-,0,0,-,0,0,-,-,-,-",
    ])
    return [f1, f2, f3], r1 + r2 + r3
