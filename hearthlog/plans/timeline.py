"""Skew-resistant window functions over a key's full history.

A standard window partitioned by appliance sorts all rows of a high-volume appliance in one task. ``Timeline`` splits
each history into slices and evaluates the window within each slice. A second window, over one summary row per slice,
computes the value carried over from the other slices, which is then joined back. The rows are shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthlog.plans.slices import (
    adaptive_slice_width,
    slice_tag,
    slice_width,
    time_slice,
)

# Window frames for the sliced queries that are written in SQL.
ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def up_to_here(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_here(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so it can be evaluated per slice.

    Attributes:
        local: Evaluates the function over the window of a single slice.
        inherit: Computes a slice's carry-over value from the slice summaries and a window over them.
        merge: Combines a row's local value with its slice's carry-over value to produce the result.
        summary: Computes the slice summary from the local value and the slice's window. It is evaluated at
            the last row of the slice.
    """

    local: Callable[[WindowSpec], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    summary: Callable[[Column, WindowSpec], Column] = lambda local, rows: local


@dataclass(frozen=True)
class Timeline:
    """The partitioning and ordering for sliced window functions.

    Attributes:
        keys: The partition key columns. Rows with a null key are dropped, so wrap nullable keys
            in a struct.
        order: The columns to sort by within each key.
        slice_by: An integer SQL expression that is non-decreasing in ``order[0]``. Defaults to its time slice.
        backwards: Whether to scan in descending order.
        n_tasks: The number of shuffle partitions. By default Spark derives it from each shuffle's compressed size.
    """

    keys: Sequence[str]
    order: Sequence[str] = ("ts", "event")
    slice_by: str | None = None
    backwards: bool = False
    n_tasks: int | None = None

    @classmethod
    def of_events(cls, events: DataFrame, *subkeys: str) -> "Timeline":
        """Build a per-appliance timeline in (ts, event) order, with slices sized for ``events`` and derived rows."""
        return cls(
            ("appliance_id", *subkeys),
            slice_by=time_slice(adaptive_slice_width(events)),
        )

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan to ``rows``, whose columns must all be orderable."""
        slice_by = self.slice_by or time_slice(
            slice_width(rows.sparkSession), self.order[0]
        )
        partition_cols = ["_slice", *self.keys]
        # Ordering by every column makes the summary and row branches read the same columns from the shuffle.
        # Spark then reuses the exchange, so the shuffle and all upstream work run only once.
        tie_breakers = [
            name for name in rows.columns if name not in (*self.keys, *self.order)
        ]
        slice_window = Window.partitionBy(*partition_cols).orderBy(
            *self._sorted(*self.order, *tie_breakers)
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(
            *self._sorted(self.order[0])
        )

        sliced = rows.withColumn("_slice", F.expr(slice_tag(slice_by, *self.keys)))
        sliced = (
            sliced.repartition(self.n_tasks, *partition_cols)
            if self.n_tasks
            else sliced.repartition(*partition_cols)
        )
        local_results = sliced.select(
            "*",
            F.lead(F.lit(False), default=True).over(slice_window).alias("_ends_slice"),
            *(
                scan.local(slice_window).alias(f"_local_{name}")
                for name, scan in scans.items()
            ),
        )
        summaries = local_results.select(
            *partition_cols,
            self.order[0],
            "_ends_slice",
            *(
                scan.summary(F.col(f"_local_{name}"), slice_window).alias(name)
                for name, scan in scans.items()
            ),
        ).filter("_ends_slice")
        if self.n_tasks:
            # Sparse histories have nearly as many slices as rows.
            summaries = summaries.repartition(self.n_tasks, *self.keys)
        inherited = summaries.select(
            *partition_cols,
            *(
                scan.inherit(F.col(name), summary_window).alias(f"_inherited_{name}")
                for name, scan in scans.items()
            ),
        )
        return local_results.join(inherited.hint("merge"), partition_cols).select(
            *rows.columns,
            *(
                scan.merge(F.col(f"_local_{name}"), F.col(f"_inherited_{name}")).alias(
                    name
                )
                for name, scan in scans.items()
            ),
        )

    def _sorted(self, *col_names: str) -> list[Column]:
        return [F.desc(name) if self.backwards else F.asc(name) for name in col_names]


def last_non_null(value: Column | str, inclusive: bool = True) -> Scan:
    """Forward-fill the last non-null value, considering the current row only if ``inclusive``."""
    frame = up_to_here if inclusive else before_here
    return Scan(
        local=lambda rows: F.last(value, ignorenulls=True).over(frame(rows)),
        summary=lambda local, rows: F.coalesce(value, local),
        inherit=lambda summary, summary_window: F.last(summary, ignorenulls=True).over(
            before_here(summary_window)
        ),
        merge=F.coalesce,
    )


def running_max(value: Column | str) -> Scan:
    """Compute the cumulative maximum, including the current row."""
    return Scan(
        local=lambda rows: F.max(value).over(up_to_here(rows)),
        inherit=lambda summary, summary_window: F.max(summary).over(
            before_here(summary_window)
        ),
        merge=F.greatest,
    )


def running_sum(value: Column | str) -> Scan:
    """Compute the cumulative sum, including the current row. ``value`` must not be null."""
    return Scan(
        local=lambda rows: F.sum(value).over(up_to_here(rows)),
        inherit=lambda summary, summary_window: F.sum(summary).over(
            up_to_here(summary_window)
        )
        - summary,
        merge=lambda local, inherited: local + inherited,
    )


def total(value: Column | str) -> Scan:
    """Compute the sum over the key's full history."""
    return Scan(
        local=lambda rows: F.sum(value).over(up_to_here(rows)),
        inherit=lambda summary, summary_window: F.sum(summary).over(
            summary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        merge=lambda local, inherited: inherited,
    )


def previous(value: Column | str) -> Scan:
    """Get the previous row's value (lag), or null for the first row."""
    wrapped = F.array(value)
    return Scan(
        local=lambda rows: F.lag(wrapped).over(rows),
        summary=lambda local, rows: wrapped,
        inherit=lambda summary, summary_window: F.lag(summary).over(summary_window),
        merge=lambda local, inherited: F.coalesce(local, inherited)[0],
    )


def following(value: Column | str) -> Scan:
    """Get the next row's value (lead), or null for the last row."""
    wrapped = F.array(value)
    return Scan(
        local=lambda rows: F.lead(wrapped).over(rows),
        summary=lambda local, rows: F.first(wrapped).over(up_to_here(rows)),
        inherit=lambda summary, summary_window: F.lead(summary).over(summary_window),
        merge=lambda local, inherited: F.coalesce(local, inherited)[0],
    )


def run_number(col_name: str) -> Scan:
    """Number runs of consecutive equal values from 1 (gaps and islands), using null-safe equality."""
    value = F.col(col_name)

    def count_changes_in_slice(rows: WindowSpec) -> Column:
        changed = (F.row_number().over(rows) > 1) & ~value.eqNullSafe(
            F.lag(value).over(rows)
        )
        return F.count_if(changed).over(up_to_here(rows))

    def get_first_run_number(summary: Column, summary_window: WindowSpec) -> Column:
        starts_run = (F.row_number().over(summary_window) == 1) | ~summary[
            "first"
        ].eqNullSafe(F.lag(summary["last"]).over(summary_window))
        return (
            F.sum(starts_run.cast("long") + summary["changes"]).over(
                up_to_here(summary_window)
            )
            - summary["changes"]
        )

    return Scan(
        local=count_changes_in_slice,
        summary=lambda local, rows: F.struct(
            F.first(value).over(up_to_here(rows)).alias("first"),
            value.alias("last"),
            local.alias("changes"),
        ),
        inherit=get_first_run_number,
        merge=lambda local, inherited: local + inherited,
    )


def run_end(next_ts_col: str) -> Column:
    """Aggregate a run's ``following`` timestamps into the next run's start time, or null if there is none."""
    return F.when(F.bool_and(F.isnotnull(next_ts_col)), F.max(next_ts_col))
