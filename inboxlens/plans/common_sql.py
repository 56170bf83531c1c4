"""Reference SQL (DuckDB dialect) for the load's shared steps.

These statements restate what the jobs compute in plain SQL over the input
tables registered as views (``report_files``, ``report_rows``,
``visitor_state``, ``load_ledger``, ``mail_domains``).  The tests run them in
DuckDB and compare with the Spark jobs; they are a second, independent
statement of the rules, not part of the jobs.

``LOAD_CTES`` is a chain of common table expressions that each query's
statement continues:

- ``discovered``: deliveries whose name follows the report naming rule
- ``marked``: discovered deliveries with ``duplicate_of``
- ``firsts``: one delivery per (file_name, size_bytes, modified_at)
- ``bound``: rows of first deliveries, fields bound by header name (``b_*``)
- ``profile``: per-file cell-class counts and row flags
- ``verdict``: per first delivery, its file-level rules and ``accepted``
- ``accepted_rows``: bound rows of accepted files
"""

CONTRACT_LIST = (
    "['email', 'jyv', 'Badmail', 'Baja', 'Fecha envio', 'Fecha open', 'Opens', 'Opens virales', "
    "'Fecha click', 'Clicks', 'Clicks virales', 'Links', 'IPs', 'Navegadores', 'Plataformas']"
)
CELLS = ("email", "jyv", "badmail", "baja", "fecha_envio", "fecha_open", "opens", "opens_virales",
         "fecha_click", "clicks", "clicks_virales", "links", "ips", "navegadores", "plataformas")
REQUIRED = ("object", "float64", "object", "object", "object", "object", "int64", "int64",
            "object", "int64", "int64", "object", "object", "object", "object")
READER_NULLS = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', "
                "'<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")
MARKERS = READER_NULLS + ", '-'"
INT_RE = "'[+-]?[0-9]+'"
NUM_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity)'"
DATE_RE = r"'([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})'"
LOCAL_RE = r"'[\p{L}0-9!#$%&''*+/=?^_`{|}~-]+(\.[\p{L}0-9!#$%&''*+/=?^_`{|}~-]+)*'"
DOMAIN_RE = r"'([\p{L}0-9]([\p{L}0-9-]{0,61}[\p{L}0-9])?\.)+([\p{L}0-9][\p{L}0-9-]{0,61})?\p{L}'"


def date_sql(c: str) -> str:
    """Lenient report date of expression ``c``."""
    parsed = f"try_strptime(regexp_replace({c}, '\\s+', ' ', 'g'), '%d/%m/%Y %H:%M')"
    return (f"(CASE WHEN regexp_full_match({c}, {DATE_RE}) AND NOT regexp_full_match({c}, '.*/0000\\s.*') "
            f"THEN {parsed} END)")


def clean_sql(c: str) -> str:
    """Expression ``c`` with missing-value markers as NULL."""
    return f"(CASE WHEN {c} NOT IN ({MARKERS}) THEN {c} END)"


def reason_sql(e: str) -> str:
    """Why address ``e`` is malformed, NULL when well formed."""
    ats = f"(length({e}) - length(replace({e}, '@', '')))"
    before_last = f"(length({e}) - length(string_split({e}, '@')[-1]) - 1)"
    local = f"string_split({e}, '@')[1]"
    domain = f"string_split({e}, '@')[2]"
    return (
        f"(CASE WHEN {e} IS NULL OR {e} = '' THEN 'missing' "
        f"WHEN length({e}) > 254 OR ({ats} > 0 AND {before_last} > 64) THEN 'too_long' "
        f"WHEN {ats} <> 1 THEN 'at_sign' "
        f"WHEN NOT regexp_full_match({local}, {LOCAL_RE}) THEN 'local_part' "
        f"WHEN NOT regexp_full_match({domain}, {DOMAIN_RE}) THEN 'domain' "
        f"WHEN lower(string_split({domain}, '.')[-1]) IN ('arpa', 'invalid', 'local', 'localhost', 'onion', 'test') "
        f"THEN 'reserved_domain' END)"
    )


_FIELDS = "list_concat([" + ", ".join(CELLS) + "], extra)"

_BOUND = ",\n    ".join(
    f"CASE WHEN s.p{k} > 0 THEN ({_FIELDS})[s.p{k}] END AS b_{c}" for k, c in enumerate(CELLS, 1)
)

_POSITIONS = ",\n    ".join(
    f"coalesce(list_position(header, {CONTRACT_LIST}[{k}]), 0) AS p{k}" for k in range(1, 16)
)

_PROFILE_COUNTS = ",\n    ".join(
    f"count(*) FILTER (WHERE NOT ({c} IS NULL OR {c} IN ({READER_NULLS}))) AS nn{k}, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, {INT_RE})) AS int{k}, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, {NUM_RE})) AS num{k}, "
    f"count(*) FILTER (WHERE {c} IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bool{k}"
    for k, c in enumerate(CELLS, 1)
)

_FIELD_COUNT = ("CASE WHEN len(extra) > 0 THEN 15 + len(extra) ELSE coalesce(list_max(["
                + ", ".join(f"CASE WHEN {c} IS NOT NULL THEN {k} END" for k, c in enumerate(CELLS, 1))
                + "]), 0) END")

_DATE_ERR = " OR ".join(
    f"({clean_sql('b_' + c)} IS NOT NULL AND {date_sql(clean_sql('b_' + c))} IS NULL)"
    for c in ("fecha_envio", "fecha_open", "fecha_click")
)


def _type_sql(k: int) -> str:
    n = "coalesce(pr.n_rows, 0)"
    return (f"CASE WHEN {n} = 0 THEN 'object' WHEN coalesce(pr.nn{k}, 0) = 0 THEN 'float64' "
            f"WHEN pr.int{k} = {n} THEN 'int64' WHEN pr.num{k} = pr.nn{k} THEN 'float64' "
            f"WHEN pr.bool{k} = {n} THEN 'bool' ELSE 'object' END")


_TYPES = ",\n    ".join(f"{_type_sql(k)} AS t{k}" for k in range(1, 16))

_BAD = "list_filter([" + ", ".join(
    f"CASE WHEN {k} <= coalesce(len(f.header), 0) AND t{k} <> '{REQUIRED[k - 1]}' THEN f.header[{k}] END"
    for k in range(1, 16)
) + "], lambda x: x IS NOT NULL)"

_CAST_BAD = (
    f"({clean_sql('b_jyv')} IS NOT NULL AND NOT regexp_full_match({clean_sql('b_jyv')}, {NUM_RE}))"
    + "".join(
        f" OR ({clean_sql('b_' + c)} IS NOT NULL AND NOT regexp_full_match({clean_sql('b_' + c)}, {INT_RE}))"
        for c in ("opens", "opens_virales", "clicks", "clicks_virales")
    )
)


_TEXT = {"email": "email", "badmail": "badmail", "baja": "unsubscribed", "links": "links", "ips": "ips",
         "navegadores": "browsers", "plataformas": "platforms"}
_INTS = {"opens": "opens", "opens_virales": "viral_opens", "clicks": "clicks", "clicks_virales": "viral_clicks"}
_DATES = {"fecha_envio": "sent_at", "fecha_open": "opened_at", "fecha_click": "clicked_at"}
LIMITS = {"email": 100, "badmail": 20, "unsubscribed": 2, "links": 25, "ips": 50, "browsers": 100, "platforms": 100}

_CLEAN_SELECT = ",\n    ".join(
    [f"{clean_sql('b_' + c)} AS {n}" for c, n in _TEXT.items()]
    + [f"coalesce(TRY_CAST({clean_sql('b_jyv')} AS DOUBLE), 0.0) AS jyv"]
    + [f"coalesce(TRY_CAST({clean_sql('b_' + c)} AS BIGINT), 0) AS {n}" for c, n in _INTS.items()]
    + [f"{date_sql(clean_sql('b_' + c))} AS {n}" for c, n in _DATES.items()]
)


def violation_items() -> list[tuple[str, str, str, str]]:
    """(column, rule, condition, length expression) of every statistics-table limit, on bound cells."""
    items = [("email", "not_null", f"{clean_sql('b_email')} IS NULL", "NULL")]
    inverse = {v: k for k, v in _TEXT.items()}
    for name, limit in LIMITS.items():
        expr = f"length({clean_sql('b_' + inverse[name])})"
        items.append((name, "too_long", f"coalesce({expr} > {limit}, false)", expr))
    for cell, name in _INTS.items():
        wide = f"TRY_CAST({clean_sql('b_' + cell)} AS HUGEINT)"
        items.append((name, "out_of_range",
                      f"coalesce({wide} NOT BETWEEN -2147483648 AND 2147483647, false)", "NULL"))
    return items


_VIOLATION = "(" + " OR ".join(cond for _, _, cond, _ in violation_items()) + ")"


def load_ctes(mode: str = "parity", candidates: str = "discovered") -> str:
    """The shared chain, ending with ``accepted_rows``; ``candidates`` names the deliveries validated."""
    if mode == "parity":
        types_rule = "len(bad_columns) > 0"
        order_rule = ""
    else:
        types_rule = "coalesce(uncastable_rows, 0) > 0"
        order_rule = (
            ", CASE WHEN list_filter(header, lambda h: list_contains(" + CONTRACT_LIST + ", h)) <> "
            "list_transform(list_sort(list_transform(list_filter(header, lambda h: list_contains(" + CONTRACT_LIST + ", h)), "
            "lambda h: {'p': list_position(" + CONTRACT_LIST + ", h), 'n': h})), lambda s: s.n) "
            "THEN 'column_order' END"
        )
    return f"""
WITH discovered AS (
  SELECT * FROM report_files WHERE starts_with(file_name, 'report') AND ends_with(file_name, '.txt')
),
marked AS (
  SELECT d.*, CASE WHEN m.first_id <> d.file_id THEN m.first_id END AS duplicate_of
  FROM discovered d JOIN (
    SELECT file_name, size_bytes, modified_at, min(file_id) AS first_id FROM discovered GROUP BY ALL
  ) m USING (file_name, size_bytes, modified_at)
),
candidate_marked AS (
  SELECT d.*, CASE WHEN m.first_id <> d.file_id THEN m.first_id END AS duplicate_of
  FROM {candidates} d JOIN (
    SELECT file_name, size_bytes, modified_at, min(file_id) AS first_id FROM {candidates} GROUP BY ALL
  ) m USING (file_name, size_bytes, modified_at)
),
firsts AS (SELECT * EXCLUDE (duplicate_of) FROM candidate_marked WHERE duplicate_of IS NULL),
shaped AS (
  SELECT file_id, coalesce(len(header), 0) AS header_fields,
    {_POSITIONS}
  FROM firsts
),
bound AS (
  SELECT r.*, s.header_fields, s.p1,
    {_BOUND}
  FROM report_rows r JOIN shaped s USING (file_id)
),
profile AS (
  SELECT file_id, count(*) AS n_rows, max({_FIELD_COUNT}) AS max_fields,
    count(*) FILTER (WHERE {_DATE_ERR}) AS date_error_rows,
    count(*) FILTER (WHERE {_CAST_BAD}) AS uncastable_rows,
    {_PROFILE_COUNTS}
  FROM bound GROUP BY file_id
),
typed AS (
  SELECT f.*, pr.max_fields, pr.date_error_rows, pr.uncastable_rows,
    {_TYPES}
  FROM firsts f LEFT JOIN profile pr USING (file_id)
),
typed2 AS (SELECT f.*, {_BAD.replace('f.header', 'header')} AS bad_columns FROM typed f),
verdict AS (
  SELECT file_id, file_name, fetched_on, modified_at, size_bytes, header, bad_columns,
    CASE WHEN size_bytes = 0 OR header IS NULL THEN ['empty_file']
    ELSE list_filter([
      CASE WHEN len(header) <> 15 THEN 'column_count' END,
      CASE WHEN len(list_filter({CONTRACT_LIST}, lambda n: NOT list_contains(header, n))) > 0 THEN 'missing_columns' END,
      CASE WHEN {types_rule} THEN 'column_types' END,
      CASE WHEN coalesce(max_fields, 0) > len(header) THEN 'ragged_row' END,
      CASE WHEN coalesce(date_error_rows, 0) > 0 THEN 'date_format' END
      {order_rule}
    ], lambda x: x IS NOT NULL) END AS rules
  FROM typed2
),
accepted_files AS (SELECT * FROM verdict WHERE len(rules) = 0),
accepted_rows AS (
  SELECT b.* FROM bound b JOIN accepted_files a USING (file_id)
),
shaped_all AS (
  SELECT file_id, coalesce(len(header), 0) AS header_fields,
    {_POSITIONS}
  FROM discovered
),
bound_all AS (
  SELECT r.*, s.header_fields, s.p1,
    {_BOUND}
  FROM report_rows r JOIN shaped_all s USING (file_id)
),
decisions AS (
  SELECT m.file_id, m.file_name, m.fetched_on, m.size_bytes, m.duplicate_of,
    (m.duplicate_of IS NULL AND coalesce(len(v.rules) = 0, false)) AS accepted
  FROM candidate_marked m LEFT JOIN verdict v USING (file_id)
),
stats_raw AS (
  SELECT file_id, row_no,
    {_CLEAN_SELECT},
    {_VIOLATION} AS violates
  FROM accepted_rows
),
stats AS (SELECT * EXCLUDE (violates) FROM stats_raw WHERE NOT violates)"""


VISITS_CTE = f""",
visits AS (
  SELECT *, {date_sql('b_fecha_envio')} AS sent_at, {date_sql('b_fecha_open')} AS opened_at,
    {date_sql('b_fecha_click')} AS clicked_at
  FROM accepted_rows WHERE {reason_sql('b_email')} IS NULL
),
spans AS (
  SELECT *, least(sent_at, opened_at, clicked_at) AS earliest, greatest(sent_at, opened_at, clicked_at) AS latest
  FROM visits
)"""
