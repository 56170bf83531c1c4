"""Reading a folder of delivered CSV reports gives the same tables as the lines themselves."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile
from urllib.parse import unquote

from builders import HEADER, golden_files, split_line
from pyspark.sql import functions as F
from inboxlens.sources.csv_folder import parse_fields
from inboxlens.plans import visitors
from inboxlens.sources import csv_folder
from inboxlens.sources.csv_folder import read_report_folder

GOLDEN = {
    "report_1.txt": [
        "ana@mail.mx,,HARD,SI,05/03/2024 09:00,05/03/2024 10:30,2,0,05/03/2024 10:35,1,0,l1,10.0.0.1,Chrome,Windows",
        "ana@mail.mx,1.5,,,10/03/2023 08:00,-,0,0,-,0,0,-,-,-,-",
        "bob@mail.mx,,,,20/01/2024 12:00,21/01/2024 07:15,1,1,-,0,0,-,10.0.0.2,Firefox,Android",
        "no-at-sign.mx,,,,01/03/2024 09:00,-,0,0,-,0,0,-,-,-,-",
    ],
    "report_2.txt": [
        "bob@mail.mx,,SOFT,SI,2/1/2024 6:05,-,0,0,-,0,0,-,-,-,-",
        'eva@mail.mx,,,,-,14/03/2024 18:00,1,0,14/03/2024 18:02,3,1,"l1,l2",10.0.0.3,Safari,iOS',
    ],
}
# Made-up odd deliveries: a short line and a 16-field line, a header-only file, an empty file, a BOM.
ODD = {
    "report_9.txt": ["zoe@mail.mx,,,,01/01/2025 10:00", "zoe@mail.mx,,,,01/01/2025 10:00,-,0,0,-,0,0,-,-,-,-,x"],
    "report_8.txt": [],
}


def _write(folder, name, lines, header=True, bom=False):
    text = ("﻿" if bom else "") + (",".join(HEADER) + "\n" if header else "") + "".join(l + "\n" for l in lines)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_golden_folder_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, lines in GOLDEN.items():
        _write(folder, name, lines)
    files, rows = read_report_folder(spark, folder, dt.date(2024, 3, 15))
    got = {(r["file_id"], r["row_no"]): tuple(r)[2:] for r in rows.collect()}
    names = {r["file_id"]: r["file_name"] for r in files.collect()}
    want = {}
    for fid, name in names.items():
        for i, line in enumerate(GOLDEN[name], 1):
            fields = split_line(line)
            want[(fid, i)] = tuple(fields[:15] + [None] * (15 - len(fields[:15]))) + (fields[15:],)
    assert got == want
    assert all(r["header"] == HEADER for r in files.collect())


def test_odd_files(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, lines in ODD.items():
        _write(folder, name, lines)
    _write(folder, "report_7.txt", [], header=False)
    _write(folder, "report_6.txt", GOLDEN["report_2.txt"], bom=True)
    files, rows = read_report_folder(spark, folder, dt.date(2025, 1, 2))
    by_name = {r["file_name"]: r for r in files.collect()}
    assert by_name["report_7.txt"]["header"] is None and by_name["report_7.txt"]["size_bytes"] == 0
    assert by_name["report_8.txt"]["header"] == HEADER
    # The line reader drops a byte-order mark at the start of a file.
    assert by_name["report_6.txt"]["header"][0] == "email"
    odd = {r["row_no"]: r for r in rows.where(f"file_id = {by_name['report_9.txt']['file_id']}").collect()}
    assert odd[1]["fecha_open"] is None and odd[1]["extra"] == []
    assert odd[2]["plataformas"] == "-" and odd[2]["extra"] == ["x"]


def test_visitors_from_folder_match_tables(spark):
    """build_visitors over the folder's tables equals build_visitors over the same lines given as tables."""
    from builders import write_tables

    folder = tempfile.mkdtemp(prefix="run-")
    for name, lines in GOLDEN.items():
        _write(folder, name, lines)
    files, rows = read_report_folder(spark, folder, dt.date(2024, 3, 15))
    root = tempfile.mkdtemp(prefix="run-")
    files.write.parquet(os.path.join(root, "report_files.parquet"))
    rows.write.parquet(os.path.join(root, "report_rows.parquet"))
    direct = write_tables(spark, *[x[:2] for x in [golden_files()]][0])
    for name in ("visitor_state", "load_ledger", "mail_domains"):
        spark.read.parquet(os.path.join(direct, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    a = sorted(map(repr, visitors.build_visitors(spark, root).collect()))
    b = sorted(map(repr, visitors.build_visitors(spark, direct).where("email != 'ana@mail.mx'").collect()))
    assert [x for x in a if "ana@mail.mx" not in x] == b


def test_every_field_of_a_wide_line_is_read(spark):
    # A made-up line of 70 fields, some quoted.
    line = ",".join(["", '"a,b"', '"say ""x"""', *(f"f{i}" for i in range(67))])
    fields = spark.createDataFrame([(line,)], "value string").select(parse_fields(F.col("value"))).first()[0]
    assert fields == ["", "a,b", 'say "x"', *(f"f{i}" for i in range(67))]


# Made up: quoted line breaks, blank lines and doubled quotes, CRLF, stray quotes, and a quote that never closes.
QUOTED_FILES = {
    "a.txt": '﻿x,y\n\n1,"two\nlines"\n \n2,"a ""b""\n\n,c"\r\n"",5" pipe\n"q"tail,\n',
    "b.txt": 'x,y\r\n1,"kept\r\nbreak"\r\n\r\n2,"' + "long text, with commas\n" * 9 + '"\r\n3,last',
    "c.txt": 'x,y\n1,fine\n2,"never closed\n3,z\n',
    "d+ e.txt": '"x","y"\n"1","2"\n',
    "e.txt": "\n\n",
}


def _expected(text):
    rows = csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""))
    return [r for r in rows if r and not (len(r) == 1 and not r[0].strip())]


def test_quoted_fields_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, text in QUOTED_FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("1", "7", "30", "100000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            for limit in (csv_folder.BROADCAST_SPLIT_LIMIT, 0):
                records, files = with_limit(limit, csv_folder.numbered_records, spark, folder)
                got = {}
                for r in records.select("path", "n", parse_fields(F.col("text")).alias("f")).orderBy("n").collect():
                    got.setdefault(unquote(os.path.basename(r["path"])), []).append((r["n"], r["f"]))
                assert got == {name: list(enumerate(_expected(text), 1)) for name, text in QUOTED_FILES.items()
                               if name not in ("c.txt", "e.txt")}
                assert [os.path.basename(r["path"]) for r in files.where("open_quote").collect()] == ["c.txt"]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def with_limit(limit, work, *args):
    before, csv_folder.BROADCAST_SPLIT_LIMIT = csv_folder.BROADCAST_SPLIT_LIMIT, limit
    try:
        return work(*args)
    finally:
        csv_folder.BROADCAST_SPLIT_LIMIT = before
