"""Runnable jobs: one function per query, each taking a session and a source folder.

A source folder holds the shop's raw extracts as ``<table>.parquet``. Jobs
that write tables put them in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return a small summary or
the written table; the others return the query's DataFrame unevaluated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import accounts
from tidemart.operators import history as hist
from tidemart.operators.erase import erase_customers
from tidemart.operators.incremental import high_water_filter, repair_fact, repair_report
from tidemart.operators.quality import key_cardinality as count_per_key
from tidemart.operators.replay import NO_END, loaded_items, order_item_states, replayed_order_items, stale_or_missing
from tidemart.operators.restate import revenue_restatements
from tidemart.plans import build, checks, clean, rebuild, reports
from tidemart.plans.models import CHECKED_BASE, RUN_DATE, Warehouse
from tidemart.session import ensure_checkpoint_dir, kept_dir, new_run_dir
from tidemart.sources.catalog import NamedSchemas
from tidemart.sources.dated import DatedTable
from tidemart.sources.raw import Sources, latest_versions
from tidemart.sources.schemas import RAW_ORDER, RAW_TABLES
from tidemart.sources.store import TableStore, version_path

SHOPPER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "country"]
EMAIL_AND_COUNTRY = ["email", "country"]
ALL_SHOPPER_FIELDS = ["first_name", "last_name", "email", "country"]
FIRST_LOAD_BEFORE = "2022-01-01 00:00:00"
SALES_MODELS = ("fct_order_items", "dim_product", "dim_customer")
HISTORY_BEFORE = dt.datetime(2016, 1, 1)
SNAPSHOT_AT = dt.datetime(2024, 6, 1)
STATE_BEFORE = "2023-01-01 00:00:00"
BUCKETED_BY = {"prep_orders": "order_id", "prep_orderitems": "order_id", "prep_returns": "order_id", "fct_order_items": "order_id", "fct_returns": "order_id"}
REPLAY_FIRST_RUN = dt.date(2016, 1, 1)
REPLAY_LAST_RUN = dt.date(2026, 1, 1)


def warehouse(spark: SparkSession, sf_dir: str, run_date: dt.date | None = RUN_DATE) -> Warehouse:
    return Warehouse(Sources(spark, sf_dir), run_date)


def _store(spark: SparkSession, job: str) -> TableStore:
    ensure_checkpoint_dir(spark)
    return TableStore(spark, new_run_dir(spark, job))


def stored_warehouse(spark: SparkSession, sf_dir: str, *models: str) -> Warehouse:
    """A warehouse that writes ``models`` once and reads the written tables from then on.

    Joins of stored tables start with a shuffle on both sides, which lets Spark
    split the partition of a best-selling product or a reseller account.
    """
    w, store = warehouse(spark, sf_dir), _store(spark, "star")
    for name in models:
        store.write(name, w.model(name))
        w.use(name, store.read(name))
    return w


# ---- sources and base layer -------------------------------------------------

def ingest_raw_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the twelve raw tables with their declared schemas and write the base layer."""
    rows = build.ingest_raw_sources(Sources(spark, sf_dir), _store(spark, "base"))
    return spark.createDataFrame(rows, build.INGEST_SCHEMA)


def seed_country_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the country lookup with its fixed schema and store it as a table."""
    store = _store(spark, "seed")
    store.write("country_regions", Sources(spark, sf_dir).raw("country_regions"))
    return store.read("country_regions")


def customer_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole raw shopper table, unchanged."""
    return Sources(spark, sf_dir).raw("shoppers").select("*")


# ---- prep layer ---------------------------------------------------------------

def build_staging_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    sources = Sources(spark, sf_dir)
    store = _store(spark, "staging")
    base = TableStore(spark, store.root + "/base")
    build.ingest_raw_sources(sources, base)
    w = Warehouse(build.StoredSources(sources, base), RUN_DATE)
    rows = build.write_models(w, TableStore(spark, store.root + "/prep"), build.PREP_MODELS)
    return spark.createDataFrame(rows, build.COUNT_SCHEMA)


def prep_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).prep_orders


def prep_orderitems(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).prep_orderitems


def prep_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).prep_customer


def prep_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).prep_product


def prep_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).prep_category


def prep_subcategory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).prep_subcategory


def prep_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).prep_returns


def prep_customer_product_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).prep_customer_product_ratings


def order_amount_dollars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.order_amount_dollars(warehouse(spark, sf_dir).prep_orders)


# ---- star schema --------------------------------------------------------------

def build_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    sources = Sources(spark, sf_dir)
    store = _store(spark, "star")
    base = TableStore(spark, store.root + "/base")
    build.ingest_raw_sources(sources, base)
    w = Warehouse(build.StoredSources(sources, base), RUN_DATE)
    build.write_models(w, TableStore(spark, store.root + "/prep"), build.PREP_MODELS)
    rows = build.write_models(w, TableStore(spark, store.root + "/star"), build.STAR_MODELS)
    return spark.createDataFrame(rows, build.COUNT_SCHEMA)


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).dim_customer


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).dim_product


def dim_supplier(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).dim_supplier


def dim_payment_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).dim_payment_method


def dim_marketing_campaign(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).dim_marketing_campaign


def bridge_campaign_subcategory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).bridge_campaign_subcategory


def fct_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stored_warehouse(spark, sf_dir, "fct_order_items").fct_order_items


def fct_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).fct_returns


def fct_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).fct_ratings


def dim_date_from_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.dim_date_from_orders(warehouse(spark, sf_dir).prep_orders)


def sales_fact_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An analyst's ad hoc SQL over the sales fact exposed as a view."""
    from tidemart.sources.catalog import adhoc_query

    fact = warehouse(spark, sf_dir).fct_order_items
    return adhoc_query(spark, "SELECT count(*) AS rows FROM fct_order_items", {"fct_order_items": fact})


def preview_sales_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Twenty rows of the sales fact; which rows is left open."""
    return warehouse(spark, sf_dir).fct_order_items.limit(20)


# ---- marts ----------------------------------------------------------------------

def build_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, counts = build.build_all(Sources(spark, sf_dir), _store(spark, "marts").root, RUN_DATE)
    return spark.createDataFrame(counts["marts"], build.COUNT_SCHEMA)


def present_sales_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stored_warehouse(spark, sf_dir, *SALES_MODELS).present_sales_overview


def present_customer_360(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).present_customer_360


def present_product_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).present_product_performance


def present_campaign_effectiveness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).present_campaign_effectiveness


def present_campaign_subcategory_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stored_warehouse(spark, sf_dir, "fct_order_items", "dim_product").present_campaign_subcategory_performance


def _earlier_marts(spark: SparkSession, sf_dir: str, store: TableStore) -> Warehouse:
    """Facts and marts as a build before STATE_BEFORE left them, written to ``store``; returns the models over all rows."""
    sources = Sources(spark, sf_dir)
    rebuild.build_marts_from(Warehouse(sources.restricted(STATE_BEFORE), RUN_DATE), store)
    return Warehouse(sources, RUN_DATE)


def compare_mart_builds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What changed in each column of the marts between a build from earlier rows and one from all rows."""
    store = _store(spark, "mart_builds")
    old, new = (TableStore(spark, f"{store.root}/{build}") for build in ("old", "new"))
    rebuild.build_marts_from(_earlier_marts(spark, sf_dir, old), new)
    return rebuild.compare_marts(old, new)


def refresh_from_new_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring earlier facts and marts up to date from the rows that landed since; rows added, replaced and unchanged per table."""
    store = _store(spark, "refresh_new_rows")
    before, after = (TableStore(spark, f"{store.root}/{state}") for state in ("before", "after"))
    w = _earlier_marts(spark, sf_dir, before)
    sales = DatedTable(spark, store.table_dir("fct_order_items"), "order_date", "orderitem_id")
    sales.create(before.read("fct_order_items"))
    rebuild.refresh(w, sales, before, after, STATE_BEFORE)
    return rebuild.refresh_report(sales, before, after)


def publish_named_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every layer as a named schema and list its tables with the rows that SQL users get."""
    store = _store(spark, "published")
    return publish_warehouse(warehouse(spark, sf_dir), customer_history(spark, sf_dir), NamedSchemas(spark, store.root)).tables()


def publish_warehouse(w: Warehouse, history: DataFrame, schemas: NamedSchemas) -> NamedSchemas:
    """Publish base views, the tables of all other layers, the country lookup and the customer history.

    Facts and order headers are bucketed by order, so that they join on it
    without a shuffle.
    """
    base = TableStore(w.spark, schemas.root + "/base_rows")
    for name in CHECKED_BASE:
        version = base.write(name, w.checked_model(name))
        schemas.publish_view("base", name, version_path(base.table_dir(name), version))
        if CHECKED_BASE[name]:
            w.sources.keep(CHECKED_BASE[name], base.read(name, version))
    for layer, names in (("prep", build.PREP_MODELS), ("dimensional", build.STAR_MODELS), ("present", build.MART_MODELS)):
        for name in names:
            w.use(name, w.spark.table(schemas.publish_table(layer, name, w.model(name), BUCKETED_BY.get(name))))
    schemas.publish_table("seeds", "country_region_mapping", w.country_lookup)
    schemas.publish_table("snapshots", "snapshot_customer", history)
    return schemas


def mart_revenue_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = stored_warehouse(spark, sf_dir, *SALES_MODELS)
    return reports.mart_revenue_reconciliation(
        w.fct_order_items, w.present_sales_overview, w.present_customer_360, w.present_product_performance,
        w.dim_customer, w.dim_product,
    )


# ---- reports -----------------------------------------------------------------------

def top_products_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.top_products_per_category(warehouse(spark, sf_dir).present_product_performance)


def supplier_sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = warehouse(spark, sf_dir)
    return reports.supplier_sales_summary(w.dim_supplier, w.fct_order_items)


def payment_method_mix_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = warehouse(spark, sf_dir)
    return reports.payment_method_mix_by_year(w.prep_orders, w.prep_payment_method)


def refunds_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.refunds_by_reason(warehouse(spark, sf_dir).fct_returns)


def days_to_return_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.days_to_return_histogram(warehouse(spark, sf_dir).fct_returns)


def rating_summary_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = stored_warehouse(spark, sf_dir, "fct_ratings", "dim_product")
    return reports.rating_summary_by_category(w.fct_ratings, w.dim_product)


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(warehouse(spark, sf_dir).fct_order_items)


def weekend_vs_weekday_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = warehouse(spark, sf_dir)
    return reports.weekend_vs_weekday_sales(w.fct_order_items, w.dim_date)


def campaign_offer_week_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = warehouse(spark, sf_dir)
    return reports.campaign_offer_week_sales(w.dim_marketing_campaign, w.fct_order_items)


def revenue_by_month_region_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.revenue_by_month_region_category(stored_warehouse(spark, sf_dir, *SALES_MODELS).present_sales_overview)


def campaign_new_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = warehouse(spark, sf_dir)
    return reports.campaign_new_customers(w.fct_order_items, w.dim_marketing_campaign)


def customer_value_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.customer_value_scores(warehouse(spark, sf_dir).fct_order_items)


def sales_by_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales per year, quarter, customer sub-region, payment method and campaign."""
    overview = stored_warehouse(spark, sf_dir, *SALES_MODELS).present_sales_overview
    return reports.sales_by_dimension(overview, ["year", "quarter_name", "sub_region", "payment_method", "campaign_name"])


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five products most often on the same orders as each product."""
    return reports.products_bought_together(warehouse(spark, sf_dir).prep_orderitems)


def key_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line items per order and product, the pair of keys that returns name."""
    return count_per_key(warehouse(spark, sf_dir).prep_orderitems, "order_id", "product_id")


def returns_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = warehouse(spark, sf_dir)
    return reports.returns_reconciliation(w.fct_returns, w.fct_order_items)


def bridge_fanout_by_campaign(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.bridge_fanout_by_campaign(warehouse(spark, sf_dir).bridge_campaign_subcategory)


def orders_outside_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.orders_outside_calendar(warehouse(spark, sf_dir).prep_orders)


def shared_customer_emails(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.shared_customer_emails(warehouse(spark, sf_dir).prep_customer)


def unmapped_customer_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = warehouse(spark, sf_dir)
    return reports.unmapped_customer_countries(w.prep_customer, w.country_lookup)


def repeated_rows_by_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = Sources(spark, sf_dir)
    return reports.repeated_rows_by_table({name: s.raw(name) for name in RAW_ORDER})


# ---- data quality ------------------------------------------------------------------

def _base(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    s = Sources(spark, sf_dir)
    return {name: s.current(name) for name in RAW_ORDER}


def null_required_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.null_required_columns(_base(spark, sf_dir))


def duplicate_key_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.duplicate_key_values(_base(spark, sf_dir))


def orphan_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.orphan_foreign_keys(_base(spark, sf_dir))


def unaccepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.unaccepted_values(_base(spark, sf_dir))


def quarantine_invalid_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split current items into a valid table and a quarantine with reasons; returns the quarantine."""
    s = Sources(spark, sf_dir)
    items = s.current("orderitems")
    flagged = checks.item_failures(items, s.raw("shop_orders"), s.raw("products"), s.raw("product_suppliers"))
    valid, quarantine = checks.split_items(flagged, items.columns)
    store = _store(spark, "quarantine")
    store.write("valid_order_items", valid)
    store.write("quarantined_order_items", quarantine)
    return store.read("quarantined_order_items").select("orderitem_id", "reasons")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build every layer, then run all declared checks over the written tables."""
    w, _ = build.build_all(Sources(spark, sf_dir), _store(spark, "quality").root, RUN_DATE, count=False)
    return build.full_quality_report(w)


def checked_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build.checked_build(Sources(spark, sf_dir), _store(spark, "checked").root, RUN_DATE)


def build_from_clean_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build every layer from the source rows that pass all declared checks; rows kept and set aside per table."""
    store = _store(spark, "clean")
    rows = TableStore(spark, store.root + "/rows")
    ingested = TableStore(spark, store.root + "/ingested")
    sources = Sources(spark, sf_dir)
    build.ingest_raw_sources(sources, ingested, count=False)
    kept = clean.set_aside(build.StoredSources(sources, ingested), rows)
    store.write("layers", build.checked_build(kept, store.root, RUN_DATE))
    failed = store.read("layers").where("status <> 'passed'")
    if not failed.isEmpty():
        raise ValueError(f"checks fail on clean rows: {failed.collect()}")
    return clean.outcomes(rows)


def daily_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build.daily_refresh(Sources(spark, sf_dir), _store(spark, "refresh").root)


# ---- incremental loads ---------------------------------------------------------------

def _two_run_load(spark: SparkSession, sf_dir: str, fact: str, date_col: str, key: str) -> DataFrame:
    """A full load of the rows landed before a day, then an incremental one that writes only the dates it changes."""
    sources = Sources(spark, sf_dir)
    store = _store(spark, f"incremental_{fact}")
    table = DatedTable(spark, store.table_dir(fact), date_col, key)
    table.create(Warehouse(sources.restricted(FIRST_LOAD_BEFORE), RUN_DATE).model(fact))
    target = table.read()
    store.write("batch", high_water_filter(Warehouse(sources, RUN_DATE).model(fact), target, date_col))
    table.upsert(store.read("batch"))
    return table.read().select(*store.read("batch").columns)


def incremental_order_items_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _two_run_load(spark, sf_dir, "fct_order_items", "order_date", "orderitem_id")


def incremental_returns_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _two_run_load(spark, sf_dir, "fct_returns", "return_date", "return_id")


def order_items_after_daily_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The line items that ten years of daily incremental loads leave in the fact, computed in one pass."""
    s = Sources(spark, sf_dir)
    return replayed_order_items(s.raw("orderitems"), s.raw("shop_orders"), REPLAY_FIRST_RUN, REPLAY_LAST_RUN)


def repair_incremental_sales_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Give a fact left by daily loads what they missed; per order date the items mended and the revenue before and after."""
    store = _store(spark, "repair")
    table = DatedTable(spark, store.table_dir("fct_order_items"), "order_date", "orderitem_id")
    s = Sources(spark, sf_dir)
    store.write("states", order_item_states(s.raw("orderitems"), s.raw("shop_orders"), REPLAY_FIRST_RUN, REPLAY_LAST_RUN))
    loaded = table.create(loaded_items(store.read("states")))
    store.write("truth", warehouse(spark, sf_dir).fct_order_items)
    repair_fact(table, store.read("truth"), store)
    return repair_report(table, loaded, store)


def late_rows_missed_by_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line items that ten years of daily loads missed or left at an outdated version."""
    s, store = Sources(spark, sf_dir), _store(spark, "late_rows")
    store.write("states", order_item_states(s.raw("orderitems"), s.raw("shop_orders"), REPLAY_FIRST_RUN, NO_END))
    return stale_or_missing(store.read("states"), REPLAY_LAST_RUN)


def monthly_revenue_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue of each order month as it was known at every month start of ten years."""
    s = Sources(spark, sf_dir)
    return revenue_restatements(s.raw("orderitems"), s.raw("shop_orders"), REPLAY_FIRST_RUN, REPLAY_LAST_RUN)


# ---- customers ---------------------------------------------------------------------------

def merge_customer_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts that share email addresses as one person, with the person's totals."""
    w = warehouse(spark, sf_dir)
    persons = accounts.person_of_customer(w.sources.raw("shoppers"), _store(spark, "accounts"))
    return accounts.totals_per_person(persons, w.present_customer_360)


ERASED_TABLES = ("shoppers", "product_ratings", "customer_history", "dim_customer", "fct_ratings", "present_sales_overview", "present_customer_360")


def erase_customer_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the tables that hold personal data and erase that of every hundredth customer from all of them."""
    w, store = warehouse(spark, sf_dir), _store(spark, "erase")
    for name in ("fct_order_items", "dim_product", *ERASED_TABLES):
        if name in ("shoppers", "product_ratings"):
            store.write(name, w.sources.raw(name))
        elif name == "customer_history":
            store.write(name, customer_history(spark, sf_dir))
        else:
            build.write_models(w, store, (name,), count=False)
    requests = w.sources.raw("shoppers").where("customer_id % 100 = 0").select("customer_id")
    return erase_customers(store, ERASED_TABLES, requests)


# ---- customer history ------------------------------------------------------------------

def _shopper_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Sources(spark, sf_dir).raw("shoppers").select(*SHOPPER_COLUMNS, "updated_at")


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hist.daily_snapshot_history(_shopper_versions(spark, sf_dir), "customer_id", "updated_at", EMAIL_AND_COUNTRY)


def _kept_history(spark: SparkSession, sf_dir: str, name: str, tracked: list[str]) -> DataFrame:
    """History kept between calls: one table per source folder in the shared folder."""
    store = TableStore(spark, kept_dir(spark, name, sf_dir))
    return hist.keep_history(store, _shopper_versions(spark, sf_dir), "customer_id", "updated_at", tracked)


def snapshot_customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history of email and country; each call adds the daily snapshots due since the last one."""
    return _kept_history(spark, sf_dir, "customer_history", EMAIL_AND_COUNTRY)


def snapshot_customer_all_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As ``snapshot_customer_history``, with a new version for a changed name, too."""
    return _kept_history(spark, sf_dir, "customer_history_all", ALL_SHOPPER_FIELDS)


def snapshot_run_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One snapshot run on an existing history, from an extract that lacks some customers."""
    versions, store = _shopper_versions(spark, sf_dir), _store(spark, "snapshot_run")
    stamp = F.col("updated_at")
    store.write("history", hist.daily_snapshot_history(versions.where(stamp < F.lit(HISTORY_BEFORE)), "customer_id", "updated_at", EMAIL_AND_COUNTRY))
    extract = latest_versions(versions.where((stamp >= F.lit(HISTORY_BEFORE)) & (stamp < F.lit(SNAPSHOT_AT))), RAW_TABLES["shoppers"])
    store.write("history", hist.snapshot_run(store.read("history"), extract.drop("updated_at"), SNAPSHOT_AT, "customer_id", EMAIL_AND_COUNTRY))
    return store.read("history")


def customer_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hist.current_versions(customer_history(spark, sf_dir)).select(*SHOPPER_COLUMNS, "valid_from")


def customer_as_of_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    orders = warehouse(spark, sf_dir).prep_orders.select("order_id", "customer_id", "order_date")
    return hist.as_of_join(
        orders, customer_history(spark, sf_dir), "customer_id",
        F.col("order_date").cast("timestamp_ntz"), ["country", "email"],
    )


def customer_country_moves_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hist.country_moves_by_year(customer_history(spark, sf_dir))


def history_integrity_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hist.integrity_violations(customer_history(spark, sf_dir))


def regional_revenue_at_order_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = warehouse(spark, sf_dir)
    as_of = customer_as_of_order(spark, sf_dir).select("order_id", "country")
    return reports.regional_revenue_at_order_time(w.fct_order_items, as_of, w.country_lookup)


# ---- approximate aggregates and models ---------------------------------------------------

def approx_distinct_customers_per_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    from tidemart.plans import approx

    return approx.approx_distinct_customers_per_month(warehouse(spark, sf_dir).fct_order_items)


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    from tidemart.plans import approx

    return approx.approx_order_value_quantiles(warehouse(spark, sf_dir).fct_order_items)


def approx_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    from tidemart.plans import approx

    return approx.approx_top_products(warehouse(spark, sf_dir).fct_order_items)


def review_sentiment_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the training split, save the model, score the held-out ratings."""
    from tidemart.plans import sentiment

    ratings = stored_warehouse(spark, sf_dir, "fct_ratings").fct_ratings  # read several times
    model_path = new_run_dir(spark, "sentiment_model")
    model = sentiment.train(ratings, model_path)
    return sentiment.score(model, ratings)
