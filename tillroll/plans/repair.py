"""Merging members that a warehouse holds twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import strip_all_space
from tillroll.sources.store import TableStore

REPAIR = "repair"

#: For each dimension: its key, the columns that name a member, and the table that refers to it.
MERGED = {
    "dim_store": ("store_id", "store_name", "store_city", "fact_sales"),
    "dim_supplier": ("supplier_id", "supplier_name", "supplier_city", "dim_product"),
}


def duplicate_members(members: DataFrame, key: str, name: str, city: str) -> DataFrame:
    """(removed_id, kept_id) of members that share name and city with one of a smaller key.

    Surrounding white space does not count, and no city equals a blank one; case counts. Members
    without a name are never duplicates.
    """
    named = members.select(key, strip_all_space(name).alias("name"), F.coalesce(strip_all_space(city), F.lit("")).alias("city"))
    named = named.where("name <> ''")
    kept = named.groupBy("name", "city").agg(F.min(key).alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(kept, ["name", "city"]).where(F.col(key) > F.col("kept_id")).select(F.col(key).alias("removed_id"), "kept_id")


def merge_duplicate_members(store: TableStore) -> DataFrame:
    """Merges duplicate stores and suppliers, and points sales and products to the member kept.

    All tables that change do so in one commit; without duplicates nothing is written. Returns
    (table_name, removed_id, kept_id, repointed_rows) for every removed member.
    """
    state = store.state()
    load = store.begin(REPAIR, state=state)
    summary, changed = None, []
    for dimension, (key, name, city, referring) in MERGED.items():
        members, rows = store.table(dimension, state), store.table(referring, state)
        merged = duplicate_members(members, key, name, city)
        uses = rows.groupBy(F.col(key).alias("removed_id")).agg(F.count(F.lit(1)).alias("repointed_rows"))
        part = merged.join(uses, "removed_id", "left").select(
            F.lit(dimension).alias("table_name"), "removed_id", "kept_id",
            F.coalesce("repointed_rows", F.lit(0).cast("bigint")).alias("repointed_rows"))
        summary = part if summary is None else summary.unionByName(part)
        if merged.isEmpty():
            continue
        store.write(load, dimension, members.join(merged, F.col(key) == F.col("removed_id"), "left_anti"))
        store.write(load, referring, rows.join(merged, F.col(key) == F.col("removed_id"), "left")
                    .withColumn(key, F.coalesce("kept_id", key)))
        changed += [dimension, referring]
    if changed:
        store.commit(load, store.written_rows(load, changed), replaced=changed)
    return summary
