"""Report tables that follow the streaming load.

Each batch adds the totals of its own facts, by product, customer, store and date, to a table of
totals. Reports are computed from the sums of these totals, which hold one row for each key: the fact
table is never read again. Numbers of distinct products and customers follow from the keys that have
totals. New rows, totals and reports become visible in one commit, so every reader finds
reports that cover exactly the messages loaded, and a batch that is applied again changes nothing.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema
from tillroll.plans import reports
from tillroll.sources.store import Load, TableStore

TOTALS = "sales_totals"
REPORTS = list(reports.REPORT_SORT_KEYS)

_MEASURES = {"revenue": "decimal(28,2)", "quantity": "bigint", "amounts": "bigint", "facts": "bigint"}


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema.WAREHOUSE_SCHEMAS[name])


@lru_cache(maxsize=1)
def schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """The columns of the totals and of every report table."""
    warehouse = {name: _empty(spark, name) for name in schema.WAREHOUSE_TABLES}
    found = {name: df.schema for name, df in reports.all_reports(warehouse).items()}
    return {TOTALS: add_up(reports.fact_totals(warehouse["fact_sales"])).schema, **found}


def add_up(totals: DataFrame) -> DataFrame:
    """One row for each key from the totals of several batches."""
    return totals.groupBy(*reports.FACT_KEYS, "_tr_set").agg(
        *[F.sum(name).cast(kind).alias(name) for name, kind in _MEASURES.items()])


def refresh(store: TableStore, load: Load) -> dict[str, int]:
    """Writes the totals of a load's new facts and all reports over its state plus the load.

    Returns the rows written to each table. If the store has facts but no totals yet, because earlier
    batches were loaded without reports, the totals of all facts are written.
    """
    state = load.state
    begun = state.rows(TOTALS) > 0 or state.rows("fact_sales") == 0
    facts = store.table("fact_sales", [load.load_id, *({} if begun else state.tables["fact_sales"])])
    store.write(load, TOTALS, reports.fact_totals(facts))
    totals = add_up(store.table(TOTALS, [load.load_id, *state.tables.get(TOTALS, {})])).persist()
    try:
        tables = {name: store.table(name, [load.load_id, *state.tables.get(name, {})])
                  for name in schema.WAREHOUSE_TABLES if name != "fact_sales"}
        for name, report in reports.all_reports({**tables, "fact_sales": reports.Totals(totals)}).items():
            store.write(load, name, report, reports.REPORT_SORT_KEYS[name])
    finally:
        totals.unpersist()
    return store.written_rows(load, [TOTALS, *REPORTS])


def report_summary(store: TableStore) -> DataFrame:
    """(report_name, row_count, revenue) of the report tables; NULL revenue where a report has none."""
    state, parts = store.state(), None
    for name in REPORTS:
        report = store.table(name, state)
        money = next((c for c in ("total_revenue", "total_spent") if c in report.columns), None)
        part = report.agg(F.count(F.lit(1)).alias("row_count"),
                          (F.sum(money) if money else F.lit(None).cast("double")).alias("revenue"))
        part = part.select(F.lit(name).alias("report_name"), "row_count", "revenue")
        parts = part if parts is None else parts.unionByName(part)
    return parts
