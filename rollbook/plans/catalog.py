"""The office catalog beside the headcount marts.

The catalog lists every office once per id; an office re-created under a new
id appears twice by name, and the latest change wins. Listings name offices
as the directory spells them, so they are matched to the catalog by exact
name: a listing office that differs in spacing or case is reported as
unmatched rather than guessed at.

Both reports start from the office mart, one row per snapshot and office, so
the join never sees more rows than there are offices per snapshot, however
many employees each holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.dedupe import keep_latest

CATALOG_COLUMNS = ("name", "office_id", "kind", "building", "room", "phone")


def current_catalog(offices: DataFrame) -> DataFrame:
    """One row per office name: the latest ``updated_at``, then the larger id."""
    return (keep_latest(offices.where(F.col("name").isNotNull()), ["name"],
                        [F.col("updated_at").desc_nulls_last(), F.col("office_id").desc()])
            .select(*CATALOG_COLUMNS))


def _matched(by_office: DataFrame, catalog: DataFrame) -> DataFrame:
    kinds = catalog.select(F.col("name").alias("office"), "kind")
    return by_office.join(kinds, "office", "left")


def headcount_by_office_kind(by_office: DataFrame, catalog: DataFrame,
                             by: Sequence[str] = ()) -> DataFrame:
    """Offices and employees per catalog kind (``member``, ``committee``,
    ``support``); offices the catalog does not list fall under a null kind."""
    return (_matched(by_office, catalog).groupBy(*by, "kind")
            .agg(F.count("*").alias("offices"),
                 F.sum("employee_count").alias("employee_count")))


def unmatched_offices(by_office: DataFrame, catalog: DataFrame,
                      by: Sequence[str] = ()) -> DataFrame:
    """Listing offices with no catalog entry of the same name, with their
    employee count."""
    names = catalog.select(F.col("name").alias("office"))
    return (by_office.join(names, "office", "left_anti")
            .select(*by, "office", "employee_count"))
