"""Reading a drop folder of comma-separated report files into the loader's input tables.

A delivered report is a text file: a header record, then one record per mail.
This source produces the two tables the jobs read:

- ``report_files``: one row per file (id, name, fetch day, modification time,
  size, header fields, and ``open_quote``, true if a quote never closes);
- ``report_rows``: one row per data record, fields in delivered order (fields
  1-15 in the cell columns, the rest in ``extra``; a field the record lacks is
  NULL, an empty field is the empty string).

Large files are read in splits by many tasks, so a split can begin inside a
quoted field that holds line breaks. A first pass finds for each split where it
would end up, and how many records it would start, if it began outside and if
it began inside quotes. Chaining these answers in file order tells how each
split really begins; then a second pass cuts the records. Only records that
cross a split's border are put together in a shuffle.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.contract import CELL_COLUMNS
from inboxlens.session import work_dir

# A field after its comma: in double quotes, where two of them stand for one, or up to the next comma.
FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
QUOTED = r'^"((?:[^"]++|"")*+)"'
# Whole fields up to the end of the text; what ends inside a quoted field doesn't match.
_WHOLE = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
WHOLE_FIELDS = re.compile(f"{_WHOLE}(?:,{_WHOLE})*+")
BLANKS = " \t\r"

# The splits of a day's files are broadcast up to this many (about 100 bytes each; a split is 128 MB of text).
BROADCAST_SPLIT_LIMIT = 200_000


def parse_fields(record: Column) -> Column:
    """All comma-separated fields of a record as text, however many it has; an empty field is the empty string."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)
    return F.transform(fields, lambda x: F.when(F.startswith(x, F.lit('"')) & F.rlike(x, F.lit(QUOTED)), F.concat(
        F.replace(F.regexp_extract(x, QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_replace(x, QUOTED, ""))).otherwise(x))


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was open before it."""
    if '"' not in line:
        return inside
    return WHOLE_FIELDS.fullmatch('"' + line if inside else line) is None


def relative_path(path: Column, folder: str) -> Column:
    """A file's path below ``folder``, from the encoded URI that the reader reports."""
    plain = F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^[a-zA-Z0-9+.-]+:/*", "")
    return F.substring(plain, F.lit(len(re.sub("^[a-zA-Z0-9+.-]+:/*", "", folder)) + 2), F.length(plain))


def list_files(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Path below the folder, name, size and modification time of every file in it, and the folder's full address.

    One directory listing through the Hadoop file system, the same metadata
    call Spark's own file index makes; no file content is read, and empty
    files are listed too.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root, found, entries = fs.makeQualified(path).toString(), fs.listFiles(path, True), []
    while found.hasNext():
        st = found.next()
        modified = dt.datetime.fromtimestamp(st.getModificationTime() / 1000, dt.timezone.utc).replace(tzinfo=None)
        entries.append((st.getPath().toString()[len(root) + 1:], st.getPath().getName(), int(st.getLen()), modified))
    schema = "path string, file_name string, size_bytes bigint, modified_at timestamp_ntz"
    return spark.createDataFrame(entries, schema), root


def split_outcomes(batches):
    """For every split: is a quote open at its end, and how many records start in it, for either way to begin."""
    at, state = None, None

    def done():
        (out, n_out), (ins, n_ins) = state
        return pa.RecordBatch.from_pylist([{"path": at[0], "block": at[1], "out": out, "n_out": n_out, "ins": ins, "n_ins": n_ins}])

    for batch in batches:
        for path, block, line in zip(*(batch[c].to_pylist() for c in ("path", "block", "value"))):
            if at != (path, block):
                if at:
                    yield done()
                at, state = (path, block), [(False, 0), (True, 0)]
            blank = not line.strip(BLANKS)
            state = [(ends_inside(line, inside), n + (not inside and not blank)) for inside, n in state]
    if at:
        yield done()


def chain_splits(outcomes: pa.Table) -> pa.Table:
    """How each split of one file begins, how many records start before it, and if the file ends in an open quote."""
    inside, before, rows = False, 0, []
    for s in sorted(outcomes.to_pylist(), key=lambda s: s["block"]):
        rows.append({"path": s["path"], "block": s["block"], "inside": inside, "before": before})
        inside, before = (s["ins"], before + s["n_ins"]) if inside else (s["out"], before + s["n_out"])
    return pa.Table.from_pylist([r | {"open_quote": inside} for r in rows])


def cut_records(batches):
    """Records with their number in the file. Pieces of one that crosses a split's border are not ``whole``."""
    at, n, inside, whole, lines, out = None, 0, False, True, [], []

    def piece(complete):
        text = "\n".join(lines)
        out.append({"path": at[0], "n": n, "block": at[1], "whole": complete,
                    "text": text[:-1] if not inside and text.endswith("\r") else text})
        lines.clear()

    for batch in batches:
        for path, block, starts_inside, before, line in zip(
                *(batch[c].to_pylist() for c in ("path", "block", "inside", "before", "value"))):
            if at != (path, block):
                if lines:
                    piece(False)
                at, n, inside, whole = (path, block), before, starts_inside, not starts_inside
            if not inside:
                if not line.strip(BLANKS):
                    continue
                n, whole = n + 1, True
            lines.append(line)
            inside = ends_inside(line, inside)
            if not inside:
                piece(whole)
        if out:
            yield pa.RecordBatch.from_pylist(out, RECORD)
            out.clear()
    if lines:
        piece(False)
        yield pa.RecordBatch.from_pylist(out, RECORD)


RECORD = pa.schema([("path", pa.string()), ("n", pa.int64()), ("block", pa.int64()), ("whole", pa.bool_()), ("text", pa.string())])


def numbered_records(spark: SparkSession, folder: str, names: str = "*") -> tuple[DataFrame, DataFrame]:
    """(records, files): each file's records, numbered from 1, and whether the file ends inside quotes.

    Lines end in LF or CRLF. A byte-order mark at a file's start and blank lines
    outside quotes are left out. Files that end inside quotes have no records.
    """
    work_dir(spark)
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", names).option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value"))
    # Of lines without quotes, the first pass only needs to know if they are blank.
    brief = lines.withColumn("value", F.when(F.contains("value", F.lit('"')), F.col("value")).when(
        F.rlike("value", F.lit(r"[^ \t\r]")), F.lit("x")).otherwise(F.lit("")))
    splits = (brief.mapInArrow(split_outcomes, "path string, block long, out boolean, n_out long, ins boolean, n_ins long")
              .groupBy("path").applyInArrow(chain_splits, "path string, block long, inside boolean, before long, open_quote boolean")
              .checkpoint())
    closed = splits.where("not open_quote").drop("open_quote")
    if closed.count() <= BROADCAST_SPLIT_LIMIT:
        placed = lines.join(F.broadcast(closed), ["path", "block"])
    else:
        placed = (lines.withColumn("at", F.monotonically_increasing_id()).join(closed, ["path", "block"])
                  .repartition("path", "block").sortWithinPartitions("path", "block", "at"))
    cut = placed.mapInArrow(cut_records, "path string, n long, block long, whole boolean, text string").checkpoint()
    joined = cut.where("not whole").groupBy("path", "n").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "text"))), lambda p: p["text"]), "\n").alias("text"))
    return (cut.where("whole").select("path", "n", "text").unionByName(joined),
            splits.groupBy("path").agg(F.bool_or("open_quote").alias("open_quote")))


def read_report_folder(spark: SparkSession, folder: str, fetched_on: dt.date, first_file_id: int = 1,
                       ids: DataFrame | None = None, names: str = "*") -> tuple[DataFrame, DataFrame]:
    """``(report_files, report_rows)`` for the files in and below ``folder``, fetched on ``fetched_on``.

    File ids are ``first_file_id`` onwards in name order, unless ``ids`` gives
    them (``path`` below the folder, ``file_id``). ``names`` is a pattern for
    file names. An empty file has a NULL header and no rows, and so has one
    with a quote that never closes.
    """
    files, root = list_files(spark, folder)
    if ids is None:
        files = files.withColumn("file_id", (F.lit(first_file_id - 1) + F.row_number().over(
            Window.orderBy("file_name", "path"))).cast("bigint"))
    else:
        files = files.join(ids.select("path", "file_id"), "path")
    records, ends = (df.withColumn("path", relative_path(F.col("path"), root)) for df in numbered_records(spark, folder, names))
    records = records.withColumn("fields", parse_fields(F.col("text")))
    headers = records.where("n = 1").select("path", F.col("fields").alias("header"))
    manifest = files.join(headers, "path", "left").join(ends, "path", "left").select(
        "file_id", "file_name", F.lit(fetched_on).cast("date").alias("fetched_on"), "modified_at",
        "size_bytes", "header", F.coalesce("open_quote", F.lit(False)).alias("open_quote"))
    n = len(CELL_COLUMNS)
    rows = (records.where("n > 1").join(files.select("path", "file_id"), "path", "inner")
            .select("file_id", (F.col("n") - 1).alias("row_no"),
                    *[F.try_element_at("fields", F.lit(k)).alias(c) for k, c in enumerate(CELL_COLUMNS, 1)],
                    F.slice("fields", F.lit(n + 1), F.greatest(F.size("fields") - n, F.lit(0))).alias("extra")))
    return manifest, rows


def write_input_tables(manifest: DataFrame, rows: DataFrame, root: str) -> None:
    """Write the two tables as ``report_files.parquet`` and ``report_rows.parquet`` under ``root``."""
    manifest.write.mode("error").parquet(root.rstrip("/") + "/report_files.parquet")
    rows.write.mode("error").parquet(root.rstrip("/") + "/report_rows.parquet")
