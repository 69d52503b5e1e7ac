"""SQL views over the raw table and the three models.

Each view resolves the latest commit at query time, so it is defined once and then atomically reflects every load and
build from any process. The definitions are persisted in the warehouse, so they outlive both the job and a
session-scoped catalog.
"""

from operator import attrgetter
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Row, SparkSession

from tickbars.models.views import daily_ohlc_sql, staged_ticks_sql
from tickbars.storage.live import build_live_sql, build_placeholder_sql
from tickbars.storage.table import HISTORY, VersionedTable

Layer = Literal["raw", "staging", "daily", "fact"]

RAW_VIEW = "stock_ticks"
STAGING_VIEW = "staged_ticks"
DAILY_VIEW = "daily_ohlc"
FACT_VIEW = "daily_prices"


class Schemas(NamedTuple):
    """The schema name for each layer, so that access can be granted per layer."""

    raw: str = "raw"
    staging: str = "staging"
    intermediate: str = "intermediate"
    analytics: str = "analytics"


class ViewNames(NamedTuple):
    """The view name for each layer, optionally schema-qualified."""

    staging: str = STAGING_VIEW
    daily: str = DAILY_VIEW
    fact: str = FACT_VIEW
    raw: str = RAW_VIEW

    @classmethod
    def in_schemas(cls, schemas: Schemas = Schemas()) -> "ViewNames":
        """Return view names qualified with each layer's schema."""
        return cls(
            f"{schemas.staging}.stg_stock_ticks",
            f"{schemas.intermediate}.int_daily_ohlc",
            f"{schemas.analytics}.fct_stock_prices_daily",
            f"{schemas.raw}.stock_ticks",
        )


class Catalog:
    """Manages the views over the raw and fact tables, persisting their definitions at `root`."""

    def __init__(
        self, spark: SparkSession, root: str, raw: VersionedTable, fact: VersionedTable
    ):
        self._spark = spark
        self._root = root
        self._raw = raw
        self._fact = fact
        self._definitions = VersionedTable(spark, root, schema="")

    def store(
        self, names: ViewNames | None = None, to_catalog: bool | None = None
    ) -> None:
        """Persist the view definitions. Omitted arguments keep their last published values.

        The views are permanent if `to_catalog` is set or any name is schema-qualified, and temporary otherwise.
        """
        stored_metadata = self._definitions.version().notes
        names = names or ViewNames(*stored_metadata.get("names", ()))
        to_catalog = (
            stored_metadata.get("to_catalog", False)
            if to_catalog is None
            else to_catalog
        )
        to_catalog = to_catalog or any("." in name for name in names)
        views = {
            names.raw: build_live_sql(
                self._raw, None if to_catalog else f"{names.raw}_{HISTORY}"
            ),
            names.staging: staged_ticks_sql(names.raw),
            names.daily: daily_ohlc_sql(names.staging),
            names.fact: build_live_sql(self._fact),
        }
        metadata = {"names": list(names), "views": views, "to_catalog": to_catalog}
        if metadata != stored_metadata:
            self._definitions.commit({}, **metadata)

    def attach(self, up_to: Layer = "fact") -> None:
        """Register any missing or outdated views in the session or its catalog, from raw through the `up_to` layer."""
        metadata = self._definitions.version().notes
        if not metadata:
            raise FileNotFoundError(f"No views have been published in {self._root}")
        names = ViewNames(*metadata["names"])
        temporary = not metadata["to_catalog"]
        raw_view = names.raw
        required_views = list(metadata["views"].items())[
            : get_args(Layer).index(up_to) + 1
        ]
        pending_views = {
            name: query
            for name, query in required_views
            if not self._is_defined(name, query, temporary)
        }
        if temporary and raw_view in pending_views:
            if history_folder := self._raw.version().parts.get(HISTORY):
                self._raw.read({HISTORY: history_folder}).createOrReplaceTempView(
                    f"{raw_view}_{HISTORY}"
                )
            # Creating a view analyses its upstream views. A placeholder for raw avoids listing its files each time.
            if pending_views.keys() & {names.staging, names.daily}:
                self._define(raw_view, build_placeholder_sql(self._raw), temporary)
                pending_views[raw_view] = pending_views.pop(raw_view)
        for name, query in pending_views.items():
            self._define(name, query, temporary)

    def _listed(self, name: str) -> Row | None:
        schema, _, view = name.rpartition(".")
        if schema and not self._spark.catalog.databaseExists(schema):
            return None
        entries = self._spark.sql(
            f"SHOW TABLE EXTENDED {schema and f'IN {schema}'} LIKE '{view}'"
        ).collect()
        # Temporary views are listed in every schema, but only shadow a permanent view when the name is unqualified.
        matches = (entry for entry in entries if not (schema and entry.isTemporary))
        return max(matches, key=attrgetter("isTemporary"), default=None)

    def _is_defined(self, name: str, query: str, temporary: bool) -> bool:
        entry = self._listed(name)
        return (
            bool(entry)
            and entry.isTemporary == temporary
            and f"View Text: {query.strip()}\n" in entry.information
        )

    def _define(self, name: str, query: str, temporary: bool) -> None:
        if schema := name.rpartition(".")[0]:
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :path",
                {"path": f"{self._root}/{schema}"},
            )
        elif not temporary:
            self._spark.catalog.dropTempView(name)
        # Use ALTER because replacing a permanent view drops it first: readers could miss it and its properties are lost.
        command = (
            "CREATE OR REPLACE TEMPORARY"
            if temporary
            else "ALTER" if self._listed(name) else "CREATE"
        )
        self._spark.sql(f"{command} VIEW {name} AS {query.strip()}")
