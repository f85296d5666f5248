"""Incrementally maintain exact result tables as new and late-arriving events are loaded.

A state store tracks the users already counted and the running totals for each table. Each load
looks up its own users, adds its deltas to the totals and upserts the changed rows. Cost therefore
scales with the size of the load rather than of the affected days, and there is no lateness limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import day_key, to_epoch_day, expand_day_keys, parse_day
from clicktide.operators.tallies import condense, enrich_events
from clicktide.plans.analyses import (
    CORE_ANALYSES,
    Analysis,
    required_dimensions,
    required_measures,
)
from clicktide.plans.running_totals import RUNNING_TOTALS
from clicktide.runtime import cached, checkpoint, run_in_parallel
from clicktide.settings import DEFAULTS, Settings
from clicktide.sources.filesystem import Folder
from clicktide.sources.ledger import StateStore, StateTable
from clicktide.sources.result_store import BY_LOADS, ResultStore
from clicktide.sources.stamps import compute_checksum


class IncrementalTables:
    """Incrementally updated result tables in an output folder, backed by a state store.

    The folder is pinned to the analyses and settings of its first load, since the state store lacks
    the data to backfill others. Tables written by batch runs are rejected for the same reason.
    """

    def __init__(
        self,
        output: Folder,
        analyses: Sequence[Analysis] = CORE_ANALYSES,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.store = ResultStore(output)
        self.store.pin_settings(settings)
        self._analyses = analyses
        self._settings = settings
        self._by_seen: dict[StateTable | None, list[Analysis]] = {}
        self._ledger_folder = output / "ledgers" / "tables"
        self._ledger_folder.pin(
            "jobs", ", ".join(sorted(analysis.name for analysis in analyses))
        )
        for analysis in analyses:
            self.store.table(analysis.layout).claim(BY_LOADS)
            self._by_seen.setdefault(RUNNING_TOTALS[analysis.name].seen, []).append(
                analysis
            )

    def apply(self, events_df: DataFrame, load: int) -> list[str]:
        """Merge a load of events into the tables and return the affected days.

        ``load`` is the idempotency key: retrying the same load is safe, and reusing its number for
        different events raises an error.
        """
        analyses = self._analyses
        state = StateStore(self._ledger_folder)
        counted_df = _filter_counted_events(
            enrich_events(events_df, self._settings), analyses
        )
        measures = sorted({*required_measures(analyses), "events", "step"})
        with cached(
            condense(counted_df, required_dimensions(analyses), measures)
        ) as aggregates_df:
            affected_days, seen_partitions = self._days_and_shelves(aggregates_df)
            self._refuse_imported_days(state, affected_days)
            previous_state, deltas = StateStore(self._ledger_folder), {}
            if state.is_new(load, compute_checksum(aggregates_df)):
                deltas = self._record(state, load, aggregates_df, seen_partitions)
            if affected_days:
                publish = partial(
                    self._publish,
                    state,
                    previous_state,
                    deltas,
                    aggregates_df,
                    affected_days,
                )
                run_in_parallel(
                    state.folder.spark,
                    [partial(publish, analysis) for analysis in analyses],
                )
        return affected_days

    def read(self, analysis: Analysis) -> DataFrame:
        """Return the current rows of an analysis's result table."""
        return self.store.table(analysis.layout).figures()

    def _days_and_shelves(
        self, aggregates_df: DataFrame
    ) -> tuple[list[str], dict[StateTable, set[int]]]:
        """Return the days a load affects and its partitions in each seen-users state table."""
        seen_tables = [seen_table for seen_table in self._by_seen if seen_table]
        partitions_df = aggregates_df.select(
            "day_no", *map(_partition_if_keyed, seen_tables)
        ).distinct()
        rows = partitions_df.withColumn("day", day_key(F.col("day_no"))).collect()
        partitions = {
            table: {row[table.name] for row in rows} - {None} for table in seen_tables
        }
        return sorted({row.day for row in rows}), partitions

    def _refuse_imported_days(
        self, state: StateStore, affected_days: list[str]
    ) -> None:
        """Reject days that have results but no state, as late events would overwrite the totals."""
        for analysis in self._analyses:
            spec = RUNNING_TOTALS[analysis.name]
            day_state_table = (
                spec.totals if spec.totals.shelf == "day_no" else spec.seen
            )
            tracked_days = state.shelves(day_state_table)
            stored_days = set(affected_days).intersection(
                self.store.table(analysis.layout).days()
            )
            if untracked_days := sorted(
                day
                for day in stored_days
                if to_epoch_day(parse_day(day)) not in tracked_days
            ):
                raise ValueError(
                    f"{analysis.layout.name} has figures for {', '.join(untracked_days)} that no load made"
                )

    def _record(
        self,
        state: StateStore,
        load: int,
        aggregates_df: DataFrame,
        seen_partitions: dict[StateTable, set[int]],
    ) -> dict[StateTable, DataFrame]:
        """Commit a load to the state store and return the deltas for each totals table."""
        with ExitStack() as cache_stack:
            tasks = [
                partial(self._additions, state, aggregates_df, table, cache_stack)
                for table in self._by_seen
            ]
            updates = reduce(or_, run_in_parallel(state.folder.spark, tasks))
            deltas = {
                table: df
                for table, df in updates.items()
                if table not in seen_partitions
            }
            delta_partitions = {
                table: table.shelves_of(df) for table, df in deltas.items()
            }
            state.record(load, updates, delta_partitions | seen_partitions)
        return deltas

    def _additions(
        self,
        state: StateStore,
        aggregates_df: DataFrame,
        seen_table: StateTable | None,
        cache_stack: ExitStack,
    ) -> dict[StateTable, DataFrame]:
        """Compute updates for ``seen_table`` and its dependent totals using one shared lookup."""
        analyses, updates = self._by_seen[seen_table], {}
        if seen_table:
            known_users_df = self._known_users(state, aggregates_df, seen_table)
            aggregates_df = aggregates_df.withColumn("known", F.lit(False)).unionByName(
                known_users_df.withColumn("known", F.lit(True)),
                allowMissingColumns=True,
            )
            if len(analyses) > 1:
                measures = sorted({*required_measures(analyses), "step"})
                aggregates_df = condense(
                    aggregates_df, [*seen_table.lookup, "known"], measures
                )
                cache_stack.enter_context(cached(aggregates_df))
            updates[seen_table] = seen_table.merge(
                aggregates_df.filter("NOT known").dropna(subset=seen_table.lookup)
            )
        for analysis in analyses:
            spec = RUNNING_TOTALS[analysis.name]
            counted_df = aggregates_df.filter(analysis.counts_event())
            # Checkpoint the deltas for later use: writing to a path invalidates Spark's caches of it.
            updates[spec.totals] = checkpoint(spec.gains(counted_df, self._settings))
        return updates

    def _known_users(
        self, state: StateStore, aggregates_df: DataFrame, seen_table: StateTable
    ) -> DataFrame:
        analyses = self._by_seen[seen_table]
        counted_df = _filter_counted_events(aggregates_df, analyses)
        window_days = max(map(self._reach, analyses))
        # Use adjacent days only to prune the lookup; joining on each would multiply the rows.
        join_keys = ["user_id"] if window_days else []
        return state.matching(
            seen_table,
            _explode_day_range(counted_df, window_days, window_days),
            join_keys,
        )

    def _publish(
        self,
        state: StateStore,
        previous_state: StateStore,
        deltas: dict[StateTable, DataFrame],
        aggregates_df: DataFrame,
        affected_days: list[str],
        analysis: Analysis,
    ) -> None:
        """Upsert one table. ``state`` is ``previous_state`` plus ``deltas`` (empty on a replay)."""
        spec = RUNNING_TOTALS[analysis.name]
        table = self.store.table(analysis.layout)
        totals_table = spec.totals
        window_days = self._reach(analysis)
        days = expand_day_keys(affected_days, before=window_days)
        keys_df = deltas.get(
            totals_table,
            _filter_counted_events(aggregates_df, [analysis])
            .select(*totals_table.lookup)
            .distinct(),
        )
        if totals_table.shelf != "day_no":
            # With only a few rows per day, a filtered scan is cheaper than a key lookup.
            epoch_days = [to_epoch_day(parse_day(day)) for day in days]
            totals_df = state.read(totals_table).filter(
                F.col("day_no").isin(epoch_days)
            )
        elif deltas:
            totals_df = totals_table.merge(
                deltas[totals_table].unionByName(
                    previous_state.matching(totals_table, keys_df)
                )
            )
        else:
            totals_df = totals_table.merge(
                state.matching(
                    totals_table, _explode_day_range(keys_df, window_days, 0)
                )
            )
        if spec.rivals:
            table.finish_stopped_upserts()
            candidates_df = spec.rivals(table.read(affected_days)).join(
                keys_df, "hour_no", "left_semi"
            )
            totals_df = totals_df.unionByName(
                candidates_df.join(totals_df, list(totals_table.lookup), "left_anti")
            )
        result_df = spec.rows(totals_df, self._settings)
        # Checkpoint when merging with existing days, which reads the rows twice.
        table.upsert(
            result_df if set(days).isdisjoint(table.days()) else checkpoint(result_df),
            days,
        )

    def _reach(self, analysis: Analysis) -> int:
        return self._settings.retention_days if analysis.looks_ahead else 0


def _filter_counted_events(df: DataFrame, analyses: Sequence[Analysis]) -> DataFrame:
    return df.filter(reduce(or_, [analysis.counts_event() for analysis in analyses]))


def _partition_if_keyed(part: StateTable) -> Column:
    has_key = reduce(and_, [F.col(name).isNotNull() for name in part.lookup])
    return F.when(has_key, F.expr(part.shelf)).alias(part.name)


def _explode_day_range(df: DataFrame, days_before: int, days_after: int) -> DataFrame:
    day_no = F.col("day_no")
    return df.withColumn(
        "day_no", F.explode(F.sequence(day_no - days_before, day_no + days_after))
    )
