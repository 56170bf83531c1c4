"""The report layout and the limits of the tables it loads into.

A campaign report is a comma-separated file with one header line and one data
line per mail sent to an address.  Everything here is data, not logic, so that
the operators can serve another feed by passing a different layout.
"""

from __future__ import annotations

import datetime as dt

# Header names of the 15 report columns, in the order the layout requires.
CONTRACT_NAMES: tuple[str, ...] = (
    "email", "jyv", "Badmail", "Baja", "Fecha envio", "Fecha open", "Opens",
    "Opens virales", "Fecha click", "Clicks", "Clicks virales", "Links", "IPs",
    "Navegadores", "Plataformas",
)

# Column that holds field k of a delivered line in the report_rows table.
CELL_COLUMNS: tuple[str, ...] = tuple(n.lower().replace(" ", "_") for n in CONTRACT_NAMES)

# Column names of the cleaned statistics table, by contract position.
CLEAN_NAMES: tuple[str, ...] = (
    "email", "jyv", "badmail", "unsubscribed", "sent_at", "opened_at", "opens",
    "viral_opens", "clicked_at", "clicks", "viral_clicks", "links", "ips",
    "browsers", "platforms",
)

# Type the layout requires at each position, in the reader's type names.
REQUIRED_TYPES: tuple[str, ...] = (
    "object", "float64", "object", "object", "object", "object", "int64", "int64",
    "object", "int64", "int64", "object", "object", "object", "object",
)

# Cells the CSV reader takes as missing, matched as whole values.
READER_NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Markers the loader turns into NULL in text cells, on top of the reader's tokens.
MISSING_MARKERS: tuple[str, ...] = ("-", "NaN")

NULL_MARKERS: tuple[str, ...] = tuple(dict.fromkeys(READER_NULL_TOKENS + MISSING_MARKERS))

# Header names of the three date columns and their cleaned names.
DATE_HEADERS: tuple[str, ...] = ("Fecha envio", "Fecha open", "Fecha click")
DATE_CELLS: tuple[str, ...] = ("fecha_envio", "fecha_open", "fecha_click")
DATE_CLEAN: tuple[str, ...] = ("sent_at", "opened_at", "clicked_at")

# Integer counters of the statistics table: cell column and cleaned name.
INT_CELLS: tuple[str, ...] = ("opens", "opens_virales", "clicks", "clicks_virales")
INT_CLEAN: tuple[str, ...] = ("opens", "viral_opens", "clicks", "viral_clicks")

# Character limits of the statistics table's text columns (VARCHAR(n)).
LENGTH_LIMITS: dict[str, int] = {
    "email": 100, "badmail": 20, "unsubscribed": 2, "links": 25, "ips": 50,
    "browsers": 100, "platforms": 100,
}

# Range of the table's 32-bit INT columns.
INT32_MIN, INT32_MAX = -2147483648, 2147483647

# Top-level domains reserved for special use; mail to them is refused.
RESERVED_TLDS: tuple[str, ...] = ("arpa", "invalid", "local", "localhost", "onion", "test")

# Address length limits: the whole address and the part before the last "@".
EMAIL_MAX_LENGTH = 254
LOCAL_PART_MAX_LENGTH = 64

# Files a run fetches: names starting and ending with these, case-sensitive.
REPORT_PREFIX = "report"
REPORT_SUFFIX = ".txt"

# A delivery is identified by these three attributes.
FILE_IDENTITY: tuple[str, ...] = ("file_name", "size_bytes", "modified_at")

# Parameters the reports are pinned to unless the caller passes others.
DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)
