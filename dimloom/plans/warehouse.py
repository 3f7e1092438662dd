"""The warehouse in the lake: where each table lives and how it is (re)built.

Layout under one root folder::

    dimensions/customer/01/, 02/ ... keyed batches, append-only
    dimensions/stock_item/01/ ...
    dimensions/supplier/01/, 02/ ... one batch per applied supplier extract
    dimensions/date/                 typed calendar, no batch number
    facts/<name>/SalesOrderPathDate=yyyy-MM-dd/                  facts loaded by day
    facts/<name>/<keys>/load=<id>/SalesOrderPathDate=yyyy-MM-dd/ the full fact, one load for each landing
    facts/<name>_exceptions/         lines a load drops or leaves unkeyed
    state/<name>/                    progress records of resumable jobs

Every ``ensure_*`` step is resumable: it skips tables that already exist
complete (each is moved into place only after its write commits) and builds
the missing ones, so a rerun after a stop neither duplicates nor loses rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.dates import as_date
from dimloom.operators.history import with_validity
from dimloom.operators.keys import assign_keys, max_key
from dimloom.operators.profile import content_digest
from dimloom.plans import dimensions as dims
from dimloom.plans import facts
from dimloom.plans.suppliers import VERSION_ORDER, feed_versions
from dimloom.schemas import struct
from dimloom.sources import fs, lake
from dimloom.sources.landing import Landing, StagedExtracts

DIMENSIONS = {
    "customer": (dims.customer_members, dims.CUSTOMER_SCHEMA, "CustomerID"),
    "stock_item": (dims.stock_item_members, dims.STOCK_ITEM_SCHEMA, "StockItemID"),
    "supplier": (dims.supplier_members, dims.SUPPLIER_SCHEMA, "SupplierID"),
}
#: The master table that lists a dimension's members.
MASTER_TABLES = {"customer": "customer_accounts", "stock_item": "stock_items", "supplier": "purchasing_suppliers"}
#: Notes of batches that come from a master table, not from an extract of the change feed.
INITIAL_NOTE, MEMBERS_NOTE = "initial", "members"
FACT_TABLES = ("sales_order_lines", "sales_orders")
HISTORY_SCHEMA = struct(
    "SupplierKey bigint, SupplierID bigint, SupplierName string, SupplierCategoryName string, "
    "ValidFromDate date, ValidToDate date, ActiveMember string")


class Warehouse:
    """One warehouse root over one landing area."""

    def __init__(self, spark: SparkSession, root: str, landing: Landing, staged: StagedExtracts):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = landing
        self.staged = staged
        self._versions: dict[str, str] = {}

    # ----- paths -------------------------------------------------------------
    def dim_path(self, name: str) -> str:
        return f"{self.root}/dimensions/{name}"

    def fact_path(self, name: str = "sales") -> str:
        """Folder of a fact; one that is made of all landed rows has a folder for each state of the landing."""
        return f"{self.root}/facts/{name}{self._versions.get(name, '')}"

    def _follow_landing(self, name: str, *more: str) -> str:
        """Tie a stored table to the orders, lines and ``more`` tables as they have landed now."""
        batches = len(lake.batch_numbers(self.spark, self.dim_path("supplier")))
        landed = self.landing.version("sales_orders", "sales_order_lines", *more)
        self._versions[name] = f"/{landed}-{batches}"
        return self.fact_path(name)

    def state_path(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    # ----- dimensions --------------------------------------------------------
    def write_initial_dimension(self, name: str) -> str:
        """Write batch 01 of a keyed dimension; refuses if it exists."""
        members, schema, business_key = DIMENSIONS[name]
        rows = dims.keyed(members(self.landing), schema.fields[0].name, business_key, schema)
        return lake.write_batch(rows, self.dim_path(name), 1, schema, sort_by=business_key, note=INITIAL_NOTE)

    def _landed_mark(self, name: str, table: str) -> str:
        """A file that exists once a dimension holds all that ``table`` has now."""
        return f"{self.state_path('dimensions')}/{name}-{self.landing.version(table)}"

    def ensure_dimension(self, name: str) -> None:
        """Write batch 01, or add the members that have landed since as a further batch."""
        mark = self._landed_mark(name, MASTER_TABLES[name])
        if fs.exists(self.spark, mark):
            return
        if 1 not in lake.batch_numbers(self.spark, self.dim_path(name)):
            self.write_initial_dimension(name)
        else:
            self.append_members(name)
        fs.touch(self.spark, mark)

    def append_members(self, name: str, changed: bool = False,
                       valid_from: dt.date = dims.INITIAL_VALID_FROM) -> int | None:
        """Compare the master table with the stored members and add what is new as the next batch.

        With ``changed``, members whose latest version differs in any column
        other than the key and the start date get a new version too; nulls are
        equal and text compares exactly. Keys continue after the largest one.
        New customers take theirs in the order in which their accounts were
        opened, so that taking several days together or singly gives the same
        keys; other members in the order of their ids. Returns the new batch's
        number, or None if there was nothing to add.
        """
        members, schema, business_key = DIMENSIONS[name]
        key, columns = schema.fields[0].name, [f.name for f in schema.fields[2:-1]]
        stored = self.dimension(name)
        latest = stored.groupBy(F.col(business_key).alias("_id")).agg(
            F.max_by(F.struct(*columns), key).alias("_stored"), F.lit(True).alias("_known"))
        rows = lake.conform(members(self.landing, valid_from).withColumn(key, F.lit(None)), schema)
        differs = F.col("_known").isNull()
        if changed:
            differs |= ~F.struct(*columns).eqNullSafe(F.col("_stored"))
        rows = rows.join(latest, F.col(business_key) == F.col("_id"), "left").where(differs)
        opened = F.lit(None).cast("date")
        if name == "customer" and not changed:
            accounts = self.landing.customer_accounts.groupBy(F.col("customer_id").alias("_account")).agg(
                F.min("account_opened_date").alias("_opened"))
            rows, opened = rows.join(accounts, F.col(business_key) == F.col("_account"), "left"), F.col("_opened")
        rows = assign_keys(rows.select(*schema.names[1:], opened.alias("_opened")), ["_opened", business_key, *columns], key,
                           start_after=max_key(stored, key))
        if rows.isEmpty():
            return None
        number = max(lake.batch_numbers(self.spark, self.dim_path(name))) + 1
        lake.write_batch(rows, self.dim_path(name), number, schema, sort_by=business_key, note=MEMBERS_NOTE)
        return number

    def member_batches(self, name: str) -> list[int]:
        """Batches that come from the master table; those of the supplier feed are left out."""
        applied = self.applied_extracts().values() if name == "supplier" else ()
        return [n for n in lake.batch_numbers(self.spark, self.dim_path(name)) if n not in applied]

    def members(self, name: str) -> DataFrame:
        """The members of a dimension as the master table gave them."""
        return self.dimension(name, self.member_batches(name))

    def dimension(self, name: str, batches: list[int] | None = None) -> DataFrame:
        """Stored rows of a dimension: all batches, or only the chosen ones."""
        _, schema, _ = DIMENSIONS[name]
        return lake.read_batches(self.spark, self.dim_path(name), schema, batches)

    def ensure_date_dimension(self) -> None:
        """Write the date dimension, or add the calendar days that have landed since."""
        path, mark = self.dim_path("date"), self._landed_mark("date", "calendar_days")
        if fs.exists(self.spark, mark):
            return
        days = dims.build_date(self.landing.calendar_days)
        if not fs.exists(self.spark, path):
            lake.write_table(days, path, sort_by="DateKey", range_by=["DateKey"])
        else:
            stored = lake.read_table(self.spark, path, dims.DATE_SCHEMA).select("DateKey")
            days.join(stored, "DateKey", "left_anti").coalesce(1).write.mode("append").parquet(path)
        fs.touch(self.spark, mark)

    def date_dimension(self) -> DataFrame:
        self.ensure_date_dimension()
        return lake.read_table(self.spark, self.dim_path("date"), dims.DATE_SCHEMA)

    def ensure_initial_dimensions(self) -> None:
        for name in DIMENSIONS:
            self.ensure_dimension(name)
        self.ensure_date_dimension()

    # ----- supplier history --------------------------------------------------
    def applied_extracts(self) -> dict[str, int]:
        """Extract date and part (text) → batch number, for every stored supplier batch."""
        notes = lake.batch_notes(self.spark, self.dim_path("supplier"))
        return {note: n for n, note in notes.items() if note not in (INITIAL_NOTE, MEMBERS_NOTE)}

    def append_supplier_extracts(self, only: dt.date | None = None,
                                 up_to: dt.date | None = None, feed: DataFrame | None = None,
                                 part: str = "") -> list[int]:
        """Append one batch per not-yet-applied extract, in ascending date order.

        Every feed row of an extract becomes a version. Keys continue after
        the largest stored key, numbered across all pending extracts at once
        by (extract date, SupplierID, ValidFrom, SupplierName,
        SupplierCategoryID), which equals applying them one by one. All
        pending batches are written in one job and moved into place in date
        order, so a stop leaves a complete prefix and a rerun resumes after it.
        An extract that arrives in several parts becomes a batch for each
        name in ``part``.
        """
        self.ensure_dimension("supplier")
        applied = self.applied_extracts()
        raw = self.landing.supplier_changes if feed is None else feed
        versions = feed_versions(raw, self.landing.reference_codes)
        if only is not None:
            versions = versions.where(F.col("ExtractDate") == F.lit(only))
        if up_to is not None:
            versions = versions.where(F.col("ExtractDate") <= F.lit(up_to))
        versions = versions.where("ExtractDate IS NOT NULL")
        if applied:
            name = F.concat(F.col("ExtractDate").cast("string"), F.lit(part))
            versions = versions.where(~name.isin(list(applied)))
        # The distinct extract dates are a calendar, not data: a few per week.
        pending = sorted(r[0] for r in versions.select("ExtractDate").distinct().collect())
        if not pending:
            return []
        dim_path = self.dim_path("supplier")
        first = max(lake.batch_numbers(self.spark, dim_path)) + 1
        numbers = {d: first + i for i, d in enumerate(pending)}
        batch_map = self.spark.createDataFrame([(d, n) for d, n in numbers.items()],
                                               "ExtractDate date, _batch int")
        start = max_key(self.dimension("supplier"), "SupplierKey")
        keyed = assign_keys(versions, ["ExtractDate", *VERSION_ORDER], "SupplierKey", start_after=start)
        keyed = keyed.join(F.broadcast(batch_map), "ExtractDate")
        notes = {n: d.isoformat() + part for d, n in numbers.items()}
        return lake.write_batches(keyed, dim_path, "_batch", dims.SUPPLIER_SCHEMA, notes, sort_by="SupplierKey")

    def supplier_history(self, batches: list[int] | None = None) -> DataFrame:
        """Stored supplier versions with ValidToDate and ActiveMember.

        Batches are append-only, so the history of batches 01..k never
        changes; it is derived once per k and stored beside the dimension,
        and later reads scan it. A set of batches that is not such a prefix
        is derived on the fly.
        """
        nums = batches if batches is not None else lake.batch_numbers(self.spark, self.dim_path("supplier"))
        if not nums:
            return with_validity(self.dimension("supplier", []), "SupplierID", "SupplierKey")
        last = max(nums)
        if sorted(nums) != list(range(1, last + 1)):
            return with_validity(self.dimension("supplier", nums), "SupplierID", "SupplierKey")
        path = f"{self.dim_path('supplier_history')}/{lake.batch_name(last)}"
        if not fs.exists(self.spark, path):
            derived = with_validity(self.dimension("supplier", nums), "SupplierID", "SupplierKey")
            lake.write_table(derived, path, sort_by="SupplierKey", range_by=["SupplierKey"])
        return lake.read_table(self.spark, path, HISTORY_SCHEMA)

    def batches_up_to(self, day: dt.date) -> list[int]:
        """The batches of the master table plus those of extracts dated on or before ``day``."""
        nums = self.member_batches("supplier") + [n for d, n in self.applied_extracts().items() if as_date(d[:10]) <= day]
        return sorted(nums)

    # ----- facts -------------------------------------------------------------
    def fact(self, name: str = "sales") -> DataFrame:
        """A stored fact with its folder date as ``SalesOrderPathDate``."""
        schema = T.StructType(facts.FACT_SCHEMA.fields + [T.StructField(facts.PATH_DATE, T.DateType())])
        return lake.read_table(self.spark, self.fact_path(name), schema).drop(lake.LOAD)

    def _initial_inputs(self):
        self.ensure_initial_dimensions()
        return self.members("customer"), self.members("stock_item"), self.landing.stock_items

    def ensure_fact(self, name: str = "sales", point_in_time: bool = False,
                    history: DataFrame | None = None) -> str | None:
        """Bring the full fact up to date: every pair of a line and an order that have landed.

        Files that have landed since the last load are joined with all others,
        and only the rows that they add are written, as a further load: folders
        of days that gain nothing keep their files. A load appears whole, with
        the list of the files it has taken in, so a rerun after a stop neither
        repeats nor misses one. The fact is built anew if a dimension has grown
        (older rows may gain a key) or a landed file was changed or removed.

        A fact in point of time takes supplier keys from ``history``, by
        default the stored one. Returns the new load's name, None without one.
        """
        cust, item, stock = self._initial_inputs()
        keys = "-".join(str(len(lake.batch_numbers(self.spark, self.dim_path(d)))) for d in DIMENSIONS)
        root, mark = f"{self.root}/facts/{name}", f"_LANDED={self.landing.version(*FACT_TABLES)}"
        complete = fs.glob_names(self.spark, f"{root}/{keys}.*/{mark}")
        if complete:
            self._versions[name] = f"/{complete[0][0]}"
            return None
        landed = {t: fs.file_keys(self.spark, self.landing.path(t)) for t in FACT_TABLES}
        folder, taken = lake.current_loads(self.spark, root, f"{keys}.", set().union(*landed.values()))
        self._versions[name] = f"/{folder}"
        new, old = ({t: [path for key, path in files.items() if (key in taken) == known] for t, files in landed.items()}
                    for known in (False, True))
        load = None
        if any(new.values()):
            pairs = facts.added_pairs(*[self.landing.dated_files(t, files[t]) if files[t] else None
                                        for t in FACT_TABLES for files in (old, new)])
            if point_in_time:
                history = self.supplier_history() if history is None else history
                rows = facts.sales_facts_as_of(pairs, cust, item, stock, history)
            else:
                rows = facts.sales_facts(pairs, cust, item, stock, self.members("supplier"))
            files = [key for t in FACT_TABLES for key in landed[t] if key not in taken]
            load = lake.write_load(rows, self.fact_path(name), facts.PATH_DATE, files, self._landed_bytes())
        fs.touch(self.spark, f"{self.fact_path(name)}/{mark}")
        return load

    def _landed_bytes(self) -> int:
        return sum(fs.total_bytes(self.spark, self.landing.path(t)) for t in FACT_TABLES)

    def fact_growth(self, load: str | None, name: str = "sales") -> DataFrame:
        """Rows of the full fact by folder day, before and after one load, for the days that it changed."""
        fact = lake.read_table(self.spark, self.fact_path(name), T.StructType([T.StructField(facts.PATH_DATE, T.DateType())]))
        added = F.count_if(F.col(lake.LOAD) == F.lit(load))
        return (fact.groupBy(facts.PATH_DATE).agg((F.count(F.lit(1)) - added).alias("RowsBefore"),
                                                  F.count(F.lit(1)).alias("RowsAfter"))
                .where("RowsAfter > RowsBefore"))

    def day_rows(self, day: dt.date, point_in_time: bool, history_batches: list[int] | None = None) -> DataFrame:
        """Fact rows of one day: pairs whose line and order folders are both ``day``."""
        cust, item, stock = self._initial_inputs()
        on_day = F.col("FilePathDate") == F.lit(day)
        pairs = facts.same_day_pairs(self.staged.lines(on_day), self.staged.orders(on_day))
        if point_in_time:
            return facts.sales_facts_as_of(pairs, cust, item, stock, self.supplier_history(history_batches))
        return facts.sales_facts(pairs, cust, item, stock, self.members("supplier"))

    def load_day(self, day: dt.date | str, name: str, point_in_time: bool = False,
                 history_batches: list[int] | None = None) -> str:
        """Replace the fact folder of ``day`` with exactly that day's rows."""
        d = as_date(day)
        return lake.replace_day(self.day_rows(d, point_in_time, history_batches),
                                self.fact_path(name), facts.PATH_DATE, d)

    def load_landed_days(self, cutoff: dt.date, name: str) -> list[dt.date]:
        """Bring a fact up to date that an initial load up to ``cutoff`` and a load for each later day share.

        The initial load pairs all lines and orders that landed up to
        ``cutoff``; a daily load pairs those that landed on its day. Both write
        folders named by the order's landing day below one root. A digest of the
        rows that each load has seen is recorded once its folders are in place,
        so a later run loads only days that have landed or changed since, and
        replaces their folders. Returns the loaded days, ``cutoff`` for the initial load.
        """
        cust, item, stock = self._initial_inputs()
        load = F.greatest(F.col("FilePathDate"), F.lit(cutoff)).alias("day")
        inputs = [x.where("FilePathDate IS NOT NULL") for x in (self.staged.lines(), self.staged.orders())]
        # One row per calendar day, whatever the number of orders.
        contents = [x.groupBy(load).agg(F.concat_ws("-", F.count(F.lit(1)), content_digest(columns)).alias("part"))
                    for x, columns in zip(inputs, (facts.LINE_COLUMNS, facts.ORDER_COLUMNS))]
        landed = {r["day"]: f"{r['lines']}/{r['orders']}" for r in
                  contents[0].withColumnRenamed("part", "lines")
                  .join(contents[1].withColumnRenamed("part", "orders"), "day", "full").collect()}
        state = self.state_path(f"{name}_loads")
        seen = {}
        if fs.has_data_files(self.spark, state):
            seen = {r["day"]: r["contents"] for r in
                    self.spark.read.parquet(state).groupBy("day").agg(F.max_by("contents", "loaded_at").alias("contents"))
                    .collect()}
        todo = sorted(d for d, contents in landed.items() if seen.get(d) != contents)
        if not todo:
            return []
        later = F.col("FilePathDate").isin([d for d in todo if d > cutoff])
        pairs = facts.same_day_pairs(self.staged.lines(later), self.staged.orders(later))
        if cutoff in todo:
            early = F.col("FilePathDate") <= F.lit(cutoff)
            pairs = pairs.unionByName(facts.order_pairs(self.staged.lines(early), self.staged.orders(early)))
        rows = facts.sales_facts(pairs, cust, item, stock, self.members("supplier"))
        (lake.by_day(rows, facts.PATH_DATE, self._landed_bytes())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(facts.PATH_DATE)
         .parquet(self.fact_path(name)))
        marks = self.spark.createDataFrame([(d, landed[d], dt.datetime.now(dt.UTC)) for d in todo],
                                           "day date, contents string, loaded_at timestamp")
        marks.coalesce(1).write.mode("append").parquet(state)
        return todo

    def completed_days(self, name: str) -> set[dt.date]:
        path = self.state_path(f"{name}_days{self._versions.get(name, '')}")
        if not fs.has_data_files(self.spark, path):
            return set()
        # One row per finished day: a calendar, bounded by the span of days.
        return {r[0] for r in self.spark.read.parquet(path).collect()}

    def backfill(self, name: str, first: dt.date, last: dt.date, days_per_job: int = 366) -> list[dt.date]:
        """Point-in-time daily loads for every day of a span, resumable.

        Days are processed in chunks of consecutive days; each chunk is one
        job that reads only its days' folders, pairs lines and orders of the
        same folder day, and overwrites exactly those day folders. After a
        chunk commits its days are recorded, and a rerun skips them.
        """
        history = self.supplier_history()
        cust, item, stock = self._initial_inputs()
        self._follow_landing(name)
        done = self.completed_days(name)
        todo = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        todo = [d for d in todo if d not in done]
        finished = []
        if todo:
            # All chunks together read every day, so each opens only its own folders.
            for table in self.staged.TABLES:
                self.staged.ensure(table)
        for i in range(0, len(todo), days_per_job):
            chunk = todo[i:i + days_per_job]
            span = F.col("FilePathDate").between(F.lit(chunk[0]), F.lit(chunk[-1]))
            chosen = F.col("FilePathDate").isin(chunk) if len(chunk) != (chunk[-1] - chunk[0]).days + 1 else span
            pairs = facts.same_day_pairs(self.staged.lines(chosen), self.staged.orders(chosen))
            rows = facts.sales_facts_as_of(pairs, cust, item, stock, history)
            (lake.by_day(rows, facts.PATH_DATE, self._landed_bytes())
             .write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(facts.PATH_DATE)
             .parquet(self.fact_path(name)))
            marks = self.spark.createDataFrame([(d,) for d in chunk], "day date")
            marks.coalesce(1).write.mode("append").parquet(self.state_path(f"{name}_days{self._versions[name]}"))
            finished += chunk
        return finished

    def ensure_exceptions(self, name: str = "sales") -> str:
        path = self._follow_landing(f"{name}_exceptions", "stock_items", "customer_accounts", "purchasing_suppliers")
        if not fs.exists(self.spark, path):
            rows = facts.load_exceptions(self.staged.lines(), self.landing.sales_orders, self.landing.stock_items,
                                         self.landing.customer_accounts, self.landing.purchasing_suppliers)
            lake.write_table(rows, path)
        return path

    def register_views(self, prefix: str = "") -> list[str]:
        """Named views over the stored folders (re-register after each write)."""
        names = []
        for name in DIMENSIONS:
            if lake.batch_numbers(self.spark, self.dim_path(name)):
                self.dimension(name).createOrReplaceTempView(f"{prefix}dim_{name}")
                names.append(f"{prefix}dim_{name}")
        if fs.exists(self.spark, self.dim_path("date")):
            self.date_dimension().createOrReplaceTempView(f"{prefix}dim_date")
            names.append(f"{prefix}dim_date")
        if fs.exists(self.spark, self.fact_path()):
            self.fact().createOrReplaceTempView(f"{prefix}fact_sales")
            names.append(f"{prefix}fact_sales")
        return names
