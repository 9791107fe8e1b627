"""Crosstab matrices in long form: cells, the dense grid and completion rates.

A matrix is a set of cells (group..., item..., unit, n). The group columns
are report_date and family, so each day's sheet has its own items and units.
Cells exist only where rows exist; densifying adds every item-unit pair of a
group with the absent value. The item axis of a sheet is bounded by its
reference list (tracked stations, ranked checks, the component catalogue), so
the grid grows linearly with the units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eolaudit.functions import percent_half_even


def crosstab_cells(rows: DataFrame, group: list[str], items: list[str], unit: str,
                   value: Column) -> DataFrame:
    """Aggregate rows into cells; `value` is the cell's aggregate (named n).

    Rows with a null group, item or unit are dropped, as a crosstab drops
    rows with a null key. Few rows share a cell, so rows are dealt out by cell
    before they are counted, not counted where they are read: a task then keeps
    its share of the cells in memory, not those of a whole part of a feed.
    """
    keys = group + items + [unit]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return rows.filter(cond).repartition(*keys).groupBy(*keys).agg(value.alias("n"))


def densify(cells: DataFrame, group: list[str], items: list[str], unit: str,
            absent_value: int = 1) -> DataFrame:
    """Every item-unit pair of each group; a pair without a cell gets absent_value.

    Adds filled, true exactly for the added pairs. Items and units come from
    the cells of the same group only.
    """
    units = cells.select(*group, unit).distinct()
    axis = cells.select(*group, *items).distinct()
    grid = units.join(axis, group, "inner")
    dense = grid.join(cells, group + items + [unit], "left")
    return dense.select(
        *group, *items, unit,
        F.coalesce(F.col("n"), F.lit(absent_value).cast("bigint")).alias("n"),
        F.col("n").isNull().alias("filled"),
    )


def grid_sizes(cells: DataFrame, group: list[str], items: list[str], unit: str) -> DataFrame:
    """Per group: rows of the dense grid, which are its units times its items, without building it."""
    return cells.groupBy(*group).agg((F.count_distinct(unit) * F.count_distinct(*items)).alias("n_rows"))


def row_counts(cells: DataFrame, group: list[str], items: list[str], unit: str,
               complete_value: int = 1, absent_value: int = 1) -> DataFrame:
    """Per group and item: complete cells and all cells of the dense grid.

    Computed from the sparse cells without densifying: with N units in the
    group, the absent cells number N minus the observed ones, and they are
    complete exactly when the absent value is the complete value.
    """
    n_units = cells.select(*group, unit).distinct().groupBy(*group).agg(
        F.count(F.lit(1)).alias("cells")
    )
    per_item = cells.groupBy(*group, *items).agg(
        F.count(F.lit(1)).alias("observed"),
        F.count_if(F.col("n") == F.lit(complete_value)).alias("observed_complete"),
    )
    absent_complete = F.lit(1 if absent_value == complete_value else 0)
    return per_item.join(n_units, group, "inner").select(
        *group, *items,
        (F.col("observed_complete")
         + (F.col("cells") - F.col("observed")) * absent_complete).cast("bigint").alias("complete"),
        F.col("cells").cast("bigint").alias("cells"),
    )


def completion_pct(counts: DataFrame, group: list[str], items: list[str]) -> DataFrame:
    """Percentage of complete cells per item, rounded half to even."""
    return counts.select(*group, *items, percent_half_even("complete", "cells").alias("pct"))


def wide_cells(dense: DataFrame, group: list[str], items: list[str], unit: str) -> DataFrame:
    """One row per group and item with a map from unit to cell value.

    The map replaces one column per unit, whose count would grow with the
    data and hit the pivot limit; every row of a group gets the same keys.
    """
    return dense.groupBy(*group, *items).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(unit), F.col("n")))).alias("cells")
    )


def zero_cells(dense: DataFrame) -> DataFrame:
    """Cells equal to 0: the cells a report highlights."""
    return dense.filter(F.col("n") == 0)
