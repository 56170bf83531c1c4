"""Address checks as column expressions, so they run inside whole-stage codegen.

``email_reason`` gives NULL for a well-formed address, or the first rule the
address breaks: ``missing``, ``too_long``, ``at_sign``, ``local_part``,
``domain`` or ``reserved_domain``.  Letters include non-ASCII letters.
Deliverability is not a syntax question; it is looked up in the domain table.

Functions take a SQL expression (usually a column name) and return SQL text;
the ``*_col`` forms wrap it in a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inboxlens.contract import EMAIL_MAX_LENGTH, LOCAL_PART_MAX_LENGTH, RESERVED_TLDS
from inboxlens.functions.sqltext import in_list, lit

_ATOM = r"[\p{L}0-9!#$%&'*+/=?^_`{|}~-]+"
LOCAL_PART_RE = rf"^{_ATOM}(?:\.{_ATOM})*\z"
_LABEL = r"[\p{L}0-9](?:[\p{L}0-9-]{0,61}[\p{L}0-9])?"
DOMAIN_RE = rf"^(?:{_LABEL}\.)+(?:[\p{{L}}0-9][\p{{L}}0-9-]{{0,61}})?\p{{L}}\z"


def email_domain(x: str) -> str:
    """The part after the last ``@``, lower-cased."""
    return f"lower(substring_index({x}, '@', -1))"


def email_reason(x: str) -> str:
    """Why an address is malformed, or NULL when it is well formed."""
    at_signs = f"(length({x}) - length(replace({x}, '@', '')))"
    after_last_at = f"substring_index({x}, '@', -1)"
    before_last_at_len = f"(length({x}) - length({after_last_at}) - 1)"
    local = f"substring_index({x}, '@', 1)"
    tld = f"lower(substring_index({after_last_at}, '.', -1))"
    return (
        f"CASE WHEN {x} IS NULL OR {x} = '' THEN 'missing' "
        f"WHEN length({x}) > {EMAIL_MAX_LENGTH} OR ({at_signs} > 0 AND {before_last_at_len} > {LOCAL_PART_MAX_LENGTH}) "
        f"THEN 'too_long' "
        f"WHEN {at_signs} != 1 THEN 'at_sign' "
        f"WHEN NOT {local} RLIKE {lit(LOCAL_PART_RE)} THEN 'local_part' "
        f"WHEN NOT {after_last_at} RLIKE {lit(DOMAIN_RE)} THEN 'domain' "
        f"WHEN {tld} IN ({in_list(RESERVED_TLDS)}) THEN 'reserved_domain' END"
    )


def email_reason_col(x: str) -> Column:
    return F.expr(email_reason(x))


def email_domain_col(x: str) -> Column:
    return F.expr(email_domain(x))
