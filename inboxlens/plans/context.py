"""The shared steps of a load, built once per job and reused by every output.

``LoadContext`` wires the operators together: discovery, first deliveries,
header binding, per-file profiles and verdicts, accepted rows.  Everything is
lazy; each property is a DataFrame that Catalyst plans when an output is
written or collected.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.contract import CELL_COLUMNS, DATE_CELLS, DEFAULT_AS_OF, INT_CELLS
from inboxlens.operators import binding, manifest, validation
from inboxlens.operators.visitors import build_visitors, visit_rows
from inboxlens.session import work_dir
from inboxlens.sources.tables import ReportTables


# Bound cells the validation reads: the address, the dates and the numeric cells.
VALIDATED_CELLS = ("email", "jyv", *DATE_CELLS, *INT_CELLS)


class LoadContext:
    """One load over a set of candidate deliveries.

    ``candidates`` defaults to every discovered delivery; a daily run passes
    only the deliveries its ledger has not seen.  ``mode`` is ``parity`` or
    ``corrected``.
    """

    def __init__(self, tables: ReportTables, mode: str = "parity", candidates: DataFrame | None = None):
        self.tables = tables
        self.mode = mode
        self._candidates = candidates

    @property
    def spark(self):
        return self.tables.spark

    def per_file(self, df: DataFrame) -> DataFrame:
        return self.tables.per_file(df)

    @cached_property
    def discovered(self) -> DataFrame:
        return manifest.discover_files(self.tables.files)

    @cached_property
    def candidates(self) -> DataFrame:
        return self._candidates if self._candidates is not None else self.discovered

    @cached_property
    def marked(self) -> DataFrame:
        """Candidates with ``duplicate_of``."""
        return manifest.mark_redeliveries(self.candidates)

    @cached_property
    def firsts(self) -> DataFrame:
        """One delivery per identity: the files that are validated."""
        return self.marked.where(F.col("duplicate_of").isNull()).drop("duplicate_of")

    def bind(self, files: DataFrame, columns: tuple[str, ...] = CELL_COLUMNS) -> DataFrame:
        return binding.join_rows_to_files(self.tables.rows, files, self.tables.files_fit_broadcast(), columns)

    @cached_property
    def joined_firsts(self) -> DataFrame:
        """Rows of the validated files with the cells validation reads bound by name."""
        return self.bind(self.firsts, VALIDATED_CELLS)

    @cached_property
    def profiles(self) -> DataFrame:
        return validation.file_profiles(self.joined_firsts, self.mode)

    @cached_property
    def file_results(self) -> DataFrame:
        """Per validated file: inferred types, ``bad_columns``, ``rules`` and ``accepted``."""
        typed = validation.with_inferred_types(self.firsts, self.per_file(self.profiles))
        return validation.file_rules(typed, self.mode)

    def freeze_verdicts(self) -> DataFrame:
        """Checkpoint the per-file verdicts so every later output reuses them.

        The verdicts are one small row per file; without this, each output
        that depends on them (errors, statistics, visitors) would profile the
        rows again.  Call before reading any dependent property.
        """
        work_dir(self.spark)
        frozen = self.file_results.checkpoint(eager=True)
        self.__dict__["file_results"] = frozen
        return frozen

    @cached_property
    def email_errors(self) -> DataFrame:
        return validation.email_error_rows(self.joined_firsts)

    @cached_property
    def validation(self) -> DataFrame:
        """Error rows (file-level and address rows) with each file's verdict."""
        return validation.validation_table(self.per_file(self.file_results), self.email_errors)

    @cached_property
    def accepted_files(self) -> DataFrame:
        return self.file_results.where("accepted").select(*manifest.MANIFEST_COLUMNS, "header")

    @cached_property
    def accepted_joined(self) -> DataFrame:
        return self.bind(self.accepted_files)

    @cached_property
    def accepted_bound(self) -> DataFrame:
        return self.accepted_joined.select(*binding.bound_columns())

    @cached_property
    def accept_decisions(self) -> DataFrame:
        """Every candidate delivery: ``duplicate_of`` and ``accepted``."""
        verdict = self.per_file(self.file_results.select("file_id", F.col("accepted").alias("_ok")))
        return self.marked.join(verdict, "file_id", "left").select(
            *manifest.MANIFEST_COLUMNS, "duplicate_of",
            (F.col("duplicate_of").isNull() & F.coalesce(F.col("_ok"), F.lit(False))).alias("accepted"),
        )

    def visits(self, undeliverable: DataFrame | None = None) -> DataFrame:
        return visit_rows(self.accepted_bound, self.mode, undeliverable)

    def visitors(self, as_of: dt.date = DEFAULT_AS_OF, by: tuple[str, ...] = (), check_domains: bool = False) -> DataFrame:
        """Per-address totals; with ``check_domains`` addresses at undeliverable domains are left out too."""
        undeliverable = self.undeliverable_domains() if check_domains else None
        return build_visitors(self.visits(undeliverable), as_of, self.mode, by)

    def undeliverable_domains(self) -> DataFrame:
        """Lower-cased domains listed as not accepting mail (any listing of that domain says so)."""
        listed = self.tables.domains.groupBy(F.lower("domain").alias("domain")).agg(
            F.bool_or(~F.col("deliverable")).alias("_bad"))
        out = listed.where("_bad").select("domain")
        return F.broadcast(out) if self.tables.domains_fit_broadcast() else out


def with_fetch_day(ctx: LoadContext, df: DataFrame, column: str = "fetched_on") -> DataFrame:
    days = ctx.per_file(ctx.candidates.select("file_id", F.col("fetched_on").alias(column)))
    return df.join(days, "file_id", "inner")

