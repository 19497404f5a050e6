"""The company warehouse: a company dimension and yearly financial facts.

Loads follow two conflict rules. The dimension keeps the first arriving row of
each name (2024 loads before 2023, so 2023 facts sit under the 2024 industry),
and facts keep the last arriving row of each (company, year), replaced whole.
Ids are unique, grow with first arrival and never change for rows that stay.
A NULL name rejects the whole load before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators.columns import conform_columns, lookup_surrogate_key, tag_year
from pagesift.operators.keys import ordered_ids, ordered_positions
from pagesift.operators.upsert import first_by_key, insert_if_absent, last_by_key, upsert_replace
from pagesift.sources.parts import LIST_SCHEMA, PartedTable, last_id
from pagesift.sources.storage import VersionedStore

COMPANIES_SCHEMA = ("company_id bigint, name string, industry string, headquarters string")
FACTS_SCHEMA = ("financial_id bigint, company_id bigint, year int, rank bigint, revenue double, "
                "profit double, assets double, market_value double, revenue_growth double, "
                "state_controlled boolean, forbes_rank bigint")
# Unfilled lookup tables of the warehouse: created empty for completeness.
INDUSTRY_SCHEMA = "industry_id bigint, industry_name string"
CITIES_SCHEMA = "city_id bigint, city_name string, tier string"

WAREHOUSE_TABLES = {
    "companies": COMPANIES_SCHEMA,
    "financial_data": FACTS_SCHEMA,
    "industry_categories": INDUSTRY_SCHEMA,
    "cities": CITIES_SCHEMA,
}

# Tables that loads change, by the key that decides where a row lies, and their ids.
KEYED_TABLES = {"companies": (("name",), "company_id"),
                "financial_data": (("company_id", "year"), "financial_id")}

FACT_COLUMNS = ["rank", "revenue", "profit", "assets", "market_value", "revenue_growth",
                "state_controlled", "forbes_rank"]
# Values a fact gets when its list has no such column.
FACT_DEFAULTS = {"state_controlled": False}
FACT_TYPES = dict(c.strip().split(" ") for c in FACTS_SCHEMA.split(","))

OUTPUT_COLUMNS = ["company_id", "name", "industry", "headquarters", "financial_id", "year",
                  "rank", "revenue", "profit", "assets", "market_value", "revenue_growth",
                  "state_controlled", "forbes_rank"]


ARRIVAL_SCHEMA = {"batch": "int", "row_seq": "bigint", "name": "string", "industry": "string",
                  "headquarters": "string", "year": "int",
                  **{c: FACT_TYPES[c] for c in FACT_COLUMNS}}


def conform(df: DataFrame, batch: int, year: int) -> DataFrame:
    """Rows of one list in warehouse shape; absent fact columns get their default.

    The year comes from the load, not from a column of the list.
    """
    tagged = tag_year(df.drop("year"), year).withColumn("batch", F.lit(batch))
    return conform_columns(tagged, ARRIVAL_SCHEMA, FACT_DEFAULTS)


def arrivals(batches: Sequence[tuple[DataFrame, int]]) -> DataFrame:
    """All incoming rows with their arrival order (batch, row_seq)."""
    out = None
    for i, (df, year) in enumerate(batches):
        part = conform(df, i, year)
        out = part if out is None else out.unionByName(part)
    return out


def reject_null_names(rows: DataFrame) -> None:
    if rows.where(F.col("name").isNull()).limit(1).count() > 0:
        raise ValueError("company load rejected: a row has no name")


class Warehouse:
    """The warehouse tables below one folder. All of them switch to a new state together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.parted = {table: PartedTable(f"{root}/{table}", WAREHOUSE_TABLES[table], *KEYED_TABLES[table])
                       for table in KEYED_TABLES}
        self.store = VersionedStore(spark, f"{root}/state", {
            table: LIST_SCHEMA if table in KEYED_TABLES else schema for table, schema in WAREHOUSE_TABLES.items()})
        self.store.create_if_absent()

    def read(self, table: str, parts: list[int] | None = None) -> DataFrame:
        listed = self.store.read(table)
        return self.parted[table].read(self.spark, listed, parts) if table in self.parted else listed

    def last_id(self, table: str) -> int:
        return last_id(self.store.read(table))

    def commit(self, changed: dict[str, DataFrame], tag: str | None) -> None:
        """Publish the rows of all touched parts."""
        self.store.commit({table: self.parted[table].rewrite(self.store.read(table), rows)
                           for table, rows in changed.items()}, tag=tag)


def merge_companies(companies: DataFrame, rows: DataFrame, start: int) -> DataFrame:
    """Dimension after the load: existing names keep their row and id, new ids lie above ``start``.

    ``companies`` must hold every row that has one of the incoming names.
    """
    firsts = first_by_key(rows.select("name", "industry", "headquarters", "batch", "row_seq"),
                          ["name"], ["batch", "row_seq"])
    new = firsts.join(companies.select("name"), "name", "left_anti")
    new = ordered_ids(new, ["batch", "row_seq"], start=start, id_col="company_id")
    return companies.unionByName(new.select(*companies.columns))


def merge_facts(facts: DataFrame, keyed: DataFrame, start: int) -> DataFrame:
    """Facts after the load: the last incoming row per (company, year) replaces the old one.

    ``keyed`` are the incoming rows with their company ids. A key that already
    had a fact keeps its financial id; new keys get ids above ``start``.
    """
    lasts = last_by_key(keyed.select("company_id", "year", "batch", "row_seq", *FACT_COLUMNS),
                        ["company_id", "year"], ["batch", "row_seq"])
    old_ids = facts.select("company_id", "year", "financial_id")
    kept = facts.join(lasts.select("company_id", "year"), ["company_id", "year"], "left_anti")
    replaced = lasts.join(old_ids, ["company_id", "year"], "left")
    fresh = ordered_ids(replaced.where(F.col("financial_id").isNull()).drop("financial_id"),
                        ["batch", "row_seq"], start=start, id_col="financial_id")
    updated = replaced.where(F.col("financial_id").isNotNull()).unionByName(fresh)
    return kept.unionByName(updated.select(*facts.columns))


def load_warehouse(spark: SparkSession, root: str, batches: Sequence[tuple[DataFrame, int]],
                   tag: str | None = None) -> Warehouse:
    """Load cleaned lists, in order, into the warehouse stored at ``root``.

    The tables are created empty if absent, even when the load is then rejected.
    Only the parts that hold incoming keys are read and written anew. They are
    published once complete, so a stopped load leaves the previous state and
    rerunning it finishes the job; rerunning with the same input leaves the same
    rows and ids. A load is skipped if its ``tag`` is that of the newest one, so a
    replayed stream batch is applied once, while older lists can return.
    """
    warehouse = Warehouse(spark, root)
    if tag is not None and tag == warehouse.store.newest_tag():
        return warehouse
    # Several steps read the incoming rows, so they are cleaned once.
    rows = arrivals(batches).checkpoint()
    reject_null_names(rows)
    parts = warehouse.parted["companies"].touched(rows)
    companies = merge_companies(warehouse.read("companies", parts), rows, warehouse.last_id("companies"))
    companies = companies.checkpoint(eager=True)
    keyed = lookup_surrogate_key(rows, companies, "name", "company_id").checkpoint()
    parts = warehouse.parted["financial_data"].touched(keyed)
    facts = merge_facts(warehouse.read("financial_data", parts), keyed, warehouse.last_id("financial_data"))
    warehouse.commit({"companies": companies, "financial_data": facts}, tag)
    return warehouse


def facts_with_companies(companies: DataFrame, facts: DataFrame) -> DataFrame:
    """Every fact joined to its company."""
    return facts.join(companies, "company_id").select(*OUTPUT_COLUMNS)


def company_ids(batches: Sequence[tuple[DataFrame, int]], start: int = 0) -> DataFrame:
    """Ids for the names of the given lists, following first arrival.

    ``first_seen`` is the 1-based position of a name's first row among the
    named rows of all lists in arrival order.
    """
    rows = None
    for i, (df, _) in enumerate(batches):
        part = df.select(F.lit(i).alias("batch"), "row_seq", "name").where(F.col("name").isNotNull())
        rows = part if rows is None else rows.unionByName(part)
    positioned = ordered_positions(rows, ["batch", "row_seq"], pos_col="first_seen")
    firsts = positioned.groupBy("name").agg(F.min("first_seen").alias("first_seen"))
    return ordered_ids(firsts, ["first_seen"], start=start, id_col="company_id")


def insert_new_companies(clean24: DataFrame, clean23: DataFrame) -> DataFrame:
    """The 2024 dimension plus 2023 names it lacks, first row per name winning."""
    def dim(df: DataFrame, source: int) -> DataFrame:
        return df.select("name", "industry", "headquarters", "row_seq",
                         F.lit(source).alias("source"))

    for df in (clean24, clean23):
        reject_null_names(df)
    target = first_by_key(dim(clean24, 2024), ["name"], ["row_seq"]).drop("row_seq")
    merged = insert_if_absent(target.withColumn("row_seq", F.lit(None).cast("bigint")),
                              dim(clean23, 2023), ["name"], ["row_seq"])
    return merged.select("name", "industry", "headquarters", F.col("source").cast("int"))


def replace_facts(target: DataFrame, incoming: DataFrame, keys: list[str],
                  order: list[str]) -> DataFrame:
    """Fact rows after a replace-by-key: incoming keys take their last row whole.

    ``replaced`` tells which rows came from ``incoming``.
    """
    stored = target.withColumn("replaced", F.lit(False))
    arriving = incoming.withColumn("replaced", F.lit(True))
    return upsert_replace(stored, arriving.select(*stored.columns, *[c for c in order if c not in keys]),
                          keys, order)


FACT_2024_COLUMNS = ["name", "year", "rank", "revenue", "profit", "assets", "market_value",
                     "forbes_rank"]


def facts_2024(clean24: DataFrame) -> DataFrame:
    """2024 facts keyed by (name, year), the last row of a repeated name winning."""
    rows = clean24.select(*FACT_2024_COLUMNS, "row_seq")
    return last_by_key(rows, ["name", "year"], ["row_seq"]).select(*FACT_2024_COLUMNS)


def commit_facts(spark: SparkSession, root: str, facts: DataFrame) -> DataFrame:
    """Write a fact state as the current version of the fact store at ``root``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in facts.schema.fields)
    store = VersionedStore(spark, root, {"facts": schema})
    store.commit({"facts": facts})
    return store.read("facts")
