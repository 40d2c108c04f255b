"""Apply change data capture (CDC) upserts and deletes as SCD type 1 or SCD type 2.

The state of a key is built from max aggregates over its changes: the latest change and, for each
column whose nulls are ignored, its *origin* (the latest change that set the column, or the latest
delete that cleared it). Because max is commutative, associative and idempotent, one aggregation
handles initial loads, incremental merges and replays. It also lets Spark partially aggregate hot
keys before the shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import to_column_exprs
from orderloom.operators.dedupe import deduplicate_by_max, split_duplicate_candidates
from orderloom.operators.scan import (
    lead_value,
    last_non_null,
    running_total,
    scan_groups,
)
from orderloom.operators.skew import HotKeys

IS_DELETE = "_is_delete"


@dataclass(frozen=True)
class ChangeFlow:
    """Define how a table's CDC events are keyed, ordered and applied.

    Column names must be valid SQL identifiers without quoting.

    Attributes:
        keys: Primary key columns of the target table.
        sequence_by: Columns that order a key's changes, regardless of arrival order.
        delete_when: SQL condition that identifies a delete. Deletes win sequence ties.
        tie_break: Columns that break any remaining ties, with nulls ordered first.
        ignore_nulls: Columns in which a null retains the previous value, but never across a
            delete. All other columns come from the latest change. Unless it is also in
            ``tie_break``, such a column must have at most one value per key and sequence.
        mostly_null: Subset of ``ignore_nulls`` that is rarely populated. Only affects performance.
    """

    keys: tuple[str, ...]
    sequence_by: tuple[str, ...]
    delete_when: str
    tie_break: tuple[str, ...] = ()
    ignore_nulls: tuple[str, ...] = ()
    mostly_null: tuple[str, ...] = ()

    @property
    def change_order(self) -> tuple[str, ...]:
        """The sort columns for a key's packed changes."""
        return (*self.sequence_by, IS_DELETE, *self.tie_break)

    def is_delete(self) -> Column:
        """Return a non-null boolean column that is true for deletes."""
        return F.expr(f"({self.delete_when}) IS TRUE")

    def pack(self, df: DataFrame) -> DataFrame:
        """Convert changes or state rows to their shuffle format, which includes ``IS_DELETE``.

        Subclasses may omit any data that ``unpack`` can recompute.
        """
        return (
            df
            if IS_DELETE in df.columns
            else df.withColumn(IS_DELETE, self.is_delete())
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the data omitted by ``pack``, keeping the ``IS_DELETE`` column."""
        return df

    def last_changes(self, changes: DataFrame) -> DataFrame:
        """Return the latest upsert or delete for each key, without forward-filling nulls."""
        latest = deduplicate_by_max(self.pack(changes), self.keys, self.change_order)
        return self.unpack(latest).drop(IS_DELETE)

    def fold(self, changes: DataFrame, state: DataFrame | None = None) -> DataFrame:
        """Merge ``changes`` with any previous ``state`` rows and return the new state.

        The state has one row per key, with ``IS_DELETE`` marking tombstones. To handle
        late-arriving changes, it holds the columns of ``changes`` plus the origin of each value
        that did not come from the latest change.
        """
        packed_state = None if state is None else self.pack(state)
        return self.unpack(self.fold_packed(self.pack(changes), packed_state))

    def fold_packed(
        self, changes: DataFrame, state: DataFrame | None = None
    ) -> DataFrame:
        """Merge changes like ``fold``, with packed inputs and output."""
        return self._resolve(self._maxima(changes, state, self.keys), changes.columns)

    def split_settled(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split materialized, packed changes into rows to merge and the state of all other keys.

        A key with a single change needs no shuffle, because that change is already its state.
        """
        candidates, unique = split_duplicate_candidates(changes, self.keys)
        origins = {
            _origin_column_name(name): _struct_sql(self._origin_fields(name))
            for name in self.ignore_nulls
        }
        null_origins = {
            name: f"if(false, {origin}, NULL)" for name, origin in origins.items()
        }
        return candidates, self._cleared(unique).withColumns(
            to_column_exprs(null_origins)
        )

    def fold_by_period(
        self, changes: DataFrame, period_col: str, state: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's packed state after every period in which it has a change or state row.

        ``period_col`` must be monotonic in the sequence, for example its month. Each period is
        aggregated first, then a window computes the running max over a key's few periods.
        """
        aggregated = self._maxima(changes, state, (*self.keys, period_col))
        window = Window.partitionBy(*self.keys).orderBy(period_col)
        running_max = {
            name: F.max(name).over(window) for name in self._offers(changes.columns)
        }
        return self._resolve(aggregated.withColumns(running_max), changes.columns)

    def live(self, state: DataFrame) -> DataFrame:
        """Return the state without tombstones or CDC metadata columns (SCD type 1)."""
        return state.filter(f"NOT {IS_DELETE}").drop(
            IS_DELETE, *map(_origin_column_name, self.ignore_nulls)
        )

    def history(
        self, packed: DataFrame, columns: Sequence[str], hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Return every version of each key with ``columns`` and its validity period (SCD type 2).

        Changes with the same key and sequence are merged, and each result that is not a delete
        is a version. It is valid from its first sequence column until the next upsert or delete.
        """
        fill_cols = tuple(name for name in columns if name in self.ignore_nulls)
        sequence_flow = replace(
            self, keys=(*self.keys, *self.sequence_by), ignore_nulls=fill_cols
        )
        # Wrap values in a struct so a delete's null counts as a value and stops the forward fill.
        wrapped_exprs = {
            name: f"if({_sets(name)}, struct({name}), NULL)" for name in fill_cols
        }
        valid_from_col = self.sequence_by[0]
        scan_exprs = {
            "version_no": running_total("_versions"),
            "valid_to": lead_value(valid_from_col),
            **{name: last_non_null(name) for name in fill_cols},
        }

        def merge_sequence_ties(changes: DataFrame) -> DataFrame:
            merged = sequence_flow.fold_packed(changes).withColumns(
                to_column_exprs(wrapped_exprs)
            )
            version_increment = f"bigint(NOT {IS_DELETE}) AS _versions"
            return merged.selectExpr(*sequence_flow.keys, version_increment, *columns)

        projected = packed.select(
            *dict.fromkeys([*self.keys, *self.change_order, *columns])
        )
        return (
            scan_groups(
                projected,
                self.keys,
                self.sequence_by,
                scan_exprs,
                merge_ties=merge_sequence_ties,
                hot=hot_keys,
            )
            .filter("_versions = 1")
            .select(
                *self.keys,
                "version_no",
                *(f"{name}.{name}" if name in fill_cols else name for name in columns),
                F.col(valid_from_col).alias("valid_from"),
                "valid_to",
                F.isnull("valid_to").alias("is_current"),
            )
        )

    @property
    def _usually_filled(self) -> list[str]:
        return [name for name in self.ignore_nulls if name not in self.mostly_null]

    def _cleared(self, changes: DataFrame) -> DataFrame:
        """Null the ``ignore_nulls`` columns of deletes so later changes cannot inherit them."""
        cleared_exprs = {
            name: f"if({IS_DELETE}, NULL, {name})" for name in self.ignore_nulls
        }
        return changes.withColumns(to_column_exprs(cleared_exprs))

    def _maxima(
        self, changes: DataFrame, state: DataFrame | None, group_by: Sequence[str]
    ) -> DataFrame:
        """Compute the max of each ``_offers`` expression per group of packed changes and state."""
        df = self._cleared(changes)
        agg_inputs = self._offers(changes.columns)
        if state is not None:
            # Treat a state row as its latest change plus the origins from earlier changes.
            latest_exprs = {
                name: f"nvl2({_origin_column_name(name)}, NULL, {name})"
                for name in self.ignore_nulls
            }
            df = df.unionByName(
                state.withColumns(to_column_exprs(latest_exprs)),
                allowMissingColumns=True,
            )
            for origin in map(_origin_column_name, self.ignore_nulls):
                agg_inputs[origin] = f"coalesce({origin}, {agg_inputs[origin]})"
        max_exprs = [
            F.expr(f"max({expr}) AS {name}") for name, expr in agg_inputs.items()
        ]
        return df.groupBy(*group_by).agg(*max_exprs)

    def _offers(self, columns: Sequence[str]) -> dict[str, str]:
        """Build the SQL input of each max aggregate, null where a change does not contribute.

        A *full* change sets every ``_usually_filled`` column. It is shuffled once rather than as
        the origin of each column, which halves the shuffle size.
        """
        is_full = " AND ".join(map(_sets, self._usually_filled)) or "true"
        payload_cols = [
            name for name in columns if name not in (*self.keys, *self.change_order)
        ]
        change_struct = _struct_sql([*self.change_order, *payload_cols])
        agg_inputs = {
            "_last_full": f"if({is_full}, {change_struct}, NULL)",
            "_last_partial": f"if({is_full}, NULL, {change_struct})",
        }
        for name in self.ignore_nulls:
            is_covered = "false" if name in self.mostly_null else is_full
            origin = _struct_sql(self._origin_fields(name))
            agg_inputs[_origin_column_name(name)] = (
                f"if({_sets(name)} AND NOT ({is_covered}), {origin}, NULL)"
            )
        return agg_inputs

    def _origin_fields(self, name: str) -> list[str]:
        """Return the sort fields up to column ``name``; later ones cannot affect its value."""
        tie_breakers = (
            self.tie_break[: self.tie_break.index(name)]
            if name in self.tie_break
            else ()
        )
        return [*self.sequence_by, IS_DELETE, *tie_breakers, name]

    def _resolve(self, aggregated: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Build each key's state row from its max aggregates."""
        latest_exprs = {"_last": "greatest(_last_full, _last_partial)"}
        for name in self._usually_filled:
            full_origin = _struct_sql(
                f"_last_full.{field} AS {field}" for field in self._origin_fields(name)
            )
            latest_exprs[_origin_column_name(name)] = (
                f"greatest({_origin_column_name(name)}, nvl2(_last_full, {full_origin}, NULL))"
            )
        state_exprs = {
            name: name if name in self.keys else f"_last.{name}" for name in columns
        }
        for name in self.ignore_nulls:
            state_exprs[name] = f"{_origin_column_name(name)}.{name}"
            state_exprs[_origin_column_name(name)] = (
                f"if({_sets(name, '_last.')}, NULL, {_origin_column_name(name)})"
            )
        select_exprs = [f"{expr} AS {name}" for name, expr in state_exprs.items()]
        return aggregated.withColumns(to_column_exprs(latest_exprs)).selectExpr(
            *select_exprs
        )


def _sets(column: str, prefix: str = "") -> str:
    """Return a SQL predicate for whether a change sets or clears an ``ignore_nulls`` column."""
    return f"({prefix}{IS_DELETE} OR {prefix}{column} IS NOT NULL)"


def _origin_column_name(column: str) -> str:
    return f"_origin_of_{column}"


def _struct_sql(fields: Iterable[str]) -> str:
    return f"struct({', '.join(fields)})"
