"""How raw tables, staging models, facts and marts depend on one another."""

from collections.abc import Callable, Collection, Mapping
from functools import cache, cached_property, partial, wraps
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import mark_hot_keys
from tallyhouse.operators.reuse import reuse_shuffles
from tallyhouse.plans import facts, marts, places
from tallyhouse.plans.staging import publish_staging_view, stage
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.session import configure, run_concurrently
from tallyhouse.sources.files import list_input_files, list_entries
from tallyhouse.sources.raw import get_latest_build_path, raw_name, read_raw
from tallyhouse.sources.scratch import checkpoint

# Each mart, and the raw tables that it is made from.
MART_SOURCES = {
    "customer_repeat_rate": ("orders", "customers"),
    "time_between_orders": ("orders", "customers"),
    "first_order_retention": ("orders", "customers", "order_reviews"),
    "category_revenue_and_volume": (
        "orders",
        "order_items",
        "products",
        "category_translation",
    ),
    "seller_performance": ("orders", "order_items", "order_reviews"),
    "delivery_time_review_score": (
        "orders",
        "order_items",
        "products",
        "category_translation",
        "order_reviews",
    ),
}
MART_NAMES = tuple(MART_SOURCES)

# What a build stores, in the order of building. The relations of one layer do not depend on one another.
MATERIALIZED_LAYERS = (
    ("pooled_opening_orders", "review_scores", "order_categories", "order_sellers"),
    ("ranked_categories", "seller_scorecards"),
    MART_NAMES,
)


def _stored_or_built(build: Callable[["Models"], DataFrame]) -> cached_property:
    """A relation that is read from its stored copy if the load has one."""

    @wraps(build)
    def relation(models: "Models") -> DataFrame:
        read = models.stored.get(build.__name__)
        return read() if read else build(models)

    return cached_property(relation)


class Models:
    """Every relation of the warehouse over one raw load, as DataFrames that are built on first use.

    Each raw table is opened once, so all relations taken from one instance see the same files. ``stored`` gives readers
    for relations that were already computed from this load. Set ``share_facts`` when a single query will read several
    marts: the facts that they have in common are then computed once, with all their columns.
    """

    def __init__(
        self,
        open_raw: Callable[[str], DataFrame],
        stored: Mapping[str, Callable[[], DataFrame]] | None = None,
        share_facts: bool = False,
    ):
        self.raw = cache(open_raw)
        self.staged = cache(lambda table: stage(self.raw(table), table))
        self.stored = stored or {}
        self.share_facts = share_facts

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        share_facts: bool = False,
        build_dir: str | None = None,
    ) -> "Models":
        """The models over a data folder, using whatever is stored in ``build_dir`` or else in its latest build."""
        build_dir = build_dir or get_latest_build_path(spark, data_dir)
        built = list_entries(spark, build_dir) if build_dir else []
        stored = {
            entry.name: partial(spark.read.parquet, entry.path) for entry in built
        }
        return cls(partial(read_raw, configure(spark), data_dir), stored, share_facts)

    @classmethod
    def for_all_marts(cls, spark: SparkSession, data_dir: str) -> "Models":
        """The models for one query over all marts. Tables are opened, and searched for hot keys, side by side."""
        models = cls.open(spark, data_dir, share_facts=True)
        if not models.stored:
            run_concurrently(
                spark, sorted(set(chain(*MART_SOURCES.values()))), models.staged
            )
            run_concurrently(spark, MATERIALIZED_LAYERS[0], partial(getattr, models))
        return models

    def keyed(self, table: str, *keys: str) -> DataFrame:
        """A staging model that is about to be joined on ``keys``, with their dominant values marked for salting."""
        return mark_hot_keys(self.staged(table), *keys)

    def _common(self, fact: DataFrame, *key: str) -> DataFrame:
        """A fact that several marts read. Spark reuses only shuffles, so one that has none is shuffled by ``key``."""
        return (
            reuse_shuffles(fact.repartition(*key) if key else fact)
            if self.share_facts
            else fact
        )

    def staging_models(self) -> dict[str, DataFrame]:
        """The nine staging models by table."""
        return {table: self.staged(table) for table in SOURCE_TABLES}

    def mart(self, name: str) -> DataFrame:
        """One of the six marts."""
        if name not in MART_NAMES:
            raise ValueError(
                f"Unknown mart {name!r}; expected one of: {', '.join(MART_NAMES)}"
            )
        return getattr(self, name)

    def marts(self) -> dict[str, DataFrame]:
        """The six marts by name."""
        return {name: self.mart(name) for name in MART_NAMES}

    def publish(
        self,
        tables: Collection[str] = SOURCE_TABLES,
        marts: Collection[str] = MART_NAMES,
    ) -> None:
        """Show this load in the session: ``raw_<table>``, ``staged_<table>``, and ``marts`` under their own names.

        The tables that the marts are made from are published with them. Any other published mart that is made from a
        table that now changes is redefined over the ``raw_`` names, so that no view goes on showing an earlier load.
        """
        views = {name: self.mart(name) for name in marts}
        raw = {
            table: self.raw(table)
            for table in chain(tables, *map(MART_SOURCES.get, views))
        }
        spark = next(iter(raw.values())).sparkSession
        changed = {
            table
            for table, rows in raw.items()
            if not _is_published(rows, raw_name(table))
        }
        for table, rows in raw.items():
            rows.createOrReplaceTempView(raw_name(table))
        for table in tables:
            publish_staging_view(spark, table)

        latest = _LazyModels(lambda table: spark.table(raw_name(table)))
        for name, sources in MART_SOURCES.items():
            if name not in views and changed.intersection(sources):
                if all(map(spark.catalog.tableExists, (name, *map(raw_name, sources)))):
                    views[name] = latest.mart(name)
        for name, mart in views.items():
            mart.createOrReplaceTempView(name)

    @cached_property
    def buyer_orders(self) -> DataFrame:
        """Orders of every status with their person. Orders without a customer row are left out."""
        return facts.with_buyer(
            self.keyed("orders", "customer_id"), self.staged("customers")
        )

    @_stored_or_built
    def pooled_opening_orders(self) -> DataFrame:
        """Each person's first two orders, where orders without a customer row are those of one null person."""
        orders = facts.with_buyer(
            self.keyed("orders", "customer_id"), self.staged("customers"), "left"
        )
        histories = orders.select(
            "customer_unique_id", *facts.PURCHASE_SORT_COLUMNS, "customer_state"
        )
        return self._common(facts.opening_orders(histories))

    @cached_property
    def opening_orders(self) -> DataFrame:
        """Each known person's first order, with the id and time of their second."""
        return self.pooled_opening_orders.filter("customer_unique_id IS NOT NULL")

    @_stored_or_built
    def review_scores(self) -> DataFrame:
        """The score of each order's latest review."""
        return self._common(facts.review_scores(self.staged("order_reviews")))

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """Delivered orders with their delivery outcome."""
        return facts.delivered_orders(self.staged("orders"))

    @cached_property
    def delivery_outcomes(self) -> DataFrame:
        """The few columns of the delivered orders that the marts and their analyses read."""
        outcome = (
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            *facts.DELIVERY_METRIC_COLUMNS,
        )
        return self._common(
            self.delivered_orders.select("order_id", *outcome), "order_id"
        )

    @cached_property
    def order_outcomes(self) -> DataFrame:
        """Delivered orders with their delivery outcome and review score, null without a review."""
        return facts.with_review_score(self.delivery_outcomes, self.review_scores)

    @cached_property
    def delivered_lines(self) -> DataFrame:
        """The lines of delivered orders."""
        return facts.join_orders(
            self.keyed("order_items", "order_id"), self.delivered_orders, "semi"
        )

    @cached_property
    def dated_deliveries(self) -> DataFrame:
        """Delivered orders whose delivery time is known."""
        return facts.dated_deliveries(self.staged("orders"))

    @cached_property
    def scored_deliveries(self) -> DataFrame:
        """Dated deliveries with their review score, null without a review."""
        return self.order_outcomes.filter(facts.has_delivery_date())

    @cached_property
    def addressed_deliveries(self) -> DataFrame:
        """Dated deliveries with their person and address, null without a customer row."""
        return facts.with_buyer(
            self.dated_deliveries,
            self.keyed("customers", "customer_zip_code_prefix"),
            "left",
        )

    @cached_property
    def buyer_deliveries(self) -> DataFrame:
        """Addressed deliveries with their review score."""
        return facts.with_review_score(self.addressed_deliveries, self.review_scores)

    @cached_property
    def catalogue(self) -> DataFrame:
        """Each product's category name and its translation."""
        return facts.build_product_catalogue(
            self.staged("products"), self.staged("category_translation")
        )

    @cached_property
    def categorized_lines(self) -> DataFrame:
        """Every line with its category."""
        return facts.with_category(
            self.keyed("order_items", "product_id"), self.catalogue
        )

    @_stored_or_built
    def order_categories(self) -> DataFrame:
        """Lines and revenue per order and category, of every status. Even the largest order has few rows here."""
        return self._common(
            facts.aggregate_order_lines(self.categorized_lines, "category")
        )

    @_stored_or_built
    def order_sellers(self) -> DataFrame:
        """Lines and revenue per order and seller, for orders of every status."""
        return facts.aggregate_order_lines(
            self.keyed("order_items", "order_id", "seller_id"), "seller_id"
        )

    @cached_property
    def category_sales(self) -> DataFrame:
        """One row per delivered order and category."""
        return self.order_categories.join(self.delivery_outcomes, "order_id")

    @cached_property
    def category_deliveries(self) -> DataFrame:
        """One row per dated delivery and category: the delivery mart's rows, for uses that need no reviews."""
        return self.order_categories.join(self.dated_deliveries, "order_id")

    @cached_property
    def seller_deliveries(self) -> DataFrame:
        """One row per delivered order and seller, for uses that need no reviews."""
        return self.order_sellers.join(self.delivery_outcomes, "order_id")

    @cached_property
    def seller_sales(self) -> DataFrame:
        """One row per delivered order and seller, with the order's delivery outcome and review score."""
        return self.order_outcomes.join(self.order_sellers, "order_id")

    @cached_property
    def shipments(self) -> DataFrame:
        """One row per dated delivery and seller, with the distance from the seller to the customer."""
        sellers = self.keyed("sellers", "seller_zip_code_prefix")
        return places.shipments(
            self.order_sellers, self.buyer_deliveries, sellers, self.zip_locations
        )

    @_stored_or_built
    def ranked_categories(self) -> DataFrame:
        """The category mart before its revenue is rounded."""
        return marts.ranked_categories(self.category_sales)

    @_stored_or_built
    def seller_scorecards(self) -> DataFrame:
        """The seller mart before it is ranked."""
        return marts.seller_scorecards(self.seller_sales)

    @cached_property
    def zip_locations(self) -> DataFrame:
        """One location per zip prefix, computed once because both ends of a shipment look it up."""
        return checkpoint(places.zip_locations(self.staged("geolocation")))

    @_stored_or_built
    def customer_repeat_rate(self) -> DataFrame:
        """Mart: one row per person."""
        return marts.customer_repeat_rate(self.opening_orders)

    @_stored_or_built
    def time_between_orders(self) -> DataFrame:
        """Mart: one row per repeat buyer."""
        return marts.time_between_orders(self.opening_orders)

    @_stored_or_built
    def first_order_retention(self) -> DataFrame:
        """Mart: one row per person. Orders without a customer row form one null person, whom the rules then expose."""
        return marts.first_order_retention(
            self.pooled_opening_orders, self.review_scores
        )

    @_stored_or_built
    def category_revenue_and_volume(self) -> DataFrame:
        """Mart: one row per category with a delivered line."""
        return marts.category_revenue_and_volume(self.ranked_categories)

    @_stored_or_built
    def seller_performance(self) -> DataFrame:
        """Mart: one row per seller with a delivered line."""
        return marts.seller_performance(self.seller_scorecards)

    @_stored_or_built
    def delivery_time_review_score(self) -> DataFrame:
        """Mart: one row per dated delivery and category."""
        return marts.delivery_time_review_score(
            self.order_categories, self.scored_deliveries
        )


class _LazyModels(Models):
    """Models that read nothing until they are queried, and so leave dominant keys to adaptive execution."""

    def keyed(self, table: str, *keys: str) -> DataFrame:
        return self.staged(table)


def _is_published(rows: DataFrame, name: str) -> bool:
    """Whether ``name`` already stands for these very rows."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        return False
    shown = spark.table(name)
    return shown.sameSemantics(rows) and list_input_files(shown) == list_input_files(
        rows
    )
