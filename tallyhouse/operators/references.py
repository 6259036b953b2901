"""Lookup views over the reference tables, used in validation and enrichment joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from copy import copy
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators import elements, mechanisms, org_views
from tallyhouse.scale.sizing import hashed_lookup, is_broadcast, lookup
from tallyhouse.sources.storage import materialize, run_concurrently

VALIDATION_VIEWS = ("routes", "known_pairs", "known_org_units")
ENRICHMENT_VIEWS = ("org_view", "mechanism_view", "element_view")
# Join keys for the views that grow with the org tree. All other views have a fixed size.
_ORG_UNIT_JOIN_KEYS = {"known_org_units": "orgunit", "org_view": "orgunituid"}


class References:
    """Reference data as of a run date.

    ``tables`` maps table names to DataFrames, e.g. :class:`tallyhouse.sources.tables.Tables`.
    Views are built lazily, so only the source tables of the views in use need to exist.

    An element/combo pair listed on two current forms produces two structured rows. With
    ``repeat_pairs=False`` it is deduplicated to one, using the name that sorts first.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], run_date: date, repeat_pairs: bool = True
    ):
        self.tables = tables
        self.run_date = run_date
        self.repeat_pairs = repeat_pairs
        self._lookups: dict[str, DataFrame] = {}
        self._stored: set[str] = set()

    def lookup(self, view: str) -> DataFrame:
        """Return a view for joining to submitted rows, broadcast if its measured size is small."""
        if view not in self._lookups:
            self._lookups[view] = lookup(getattr(self, view))
        return self._lookups[view]

    def for_units_of(self, df: DataFrame, view: str = "org_view") -> References:
        """Return references for use only in joins with ``df``.

        An org tree view that is too large to broadcast is filtered to the org units in ``df``.
        A batch usually references only a small part of the tree, so the join can avoid a shuffle.
        """
        if is_broadcast(self.lookup(view)):
            return self
        join_key = _ORG_UNIT_JOIN_KEYS[view]
        unit_ids = lookup(df.select(col("orgunit").alias(join_key)).distinct())
        filtered = copy(self)
        filtered._stored = set(self._stored)
        filtered._lookups = dict(self._lookups)
        filtered._lookups[view] = hashed_lookup(
            self.lookup(view).join(unit_ids, join_key, "left_semi")
        )
        return filtered

    def store(
        self, *views: str, keep: Callable[[str, DataFrame], DataFrame] | None = None
    ) -> None:
        """Materialize views once so that repeated joins in a job see a consistent snapshot.

        ``keep`` persists a named view and returns the stored table. The default uses scratch space.
        """

        def store_view(view: str) -> None:
            df = getattr(self, view)
            self._lookups[view] = lookup(keep(view, df) if keep else materialize(df))
            self._stored.add(view)

        pending_tasks = [
            partial(store_view, view) for view in views if view not in self._stored
        ]
        run_concurrently(self.active_mechanisms.sparkSession, *pending_tasks)

    @cached_property
    def active_mechanisms(self) -> DataFrame:
        register = self.tables["mechanisms"]
        roster = self.tables["partner_roster"]
        return mechanisms.active_mechanisms(register, roster, self.run_date)

    @cached_property
    def expectations(self) -> DataFrame:
        """The active mechanisms, with an ``expected`` flag for those that should submit files."""
        return mechanisms.with_expected_flag(
            self.active_mechanisms, self.tables["partner_roster"]
        )

    @cached_property
    def current_combos(self) -> DataFrame:
        return elements.current_combos(
            self.tables["data_sets"], self.tables["element_combos"]
        )

    @property
    def routes(self) -> DataFrame:
        return mechanisms.build_output_routes(self.active_mechanisms)

    @property
    def known_pairs(self) -> DataFrame:
        return elements.get_distinct_element_pairs(self.current_combos)

    @property
    def known_org_units(self) -> DataFrame:
        return self.tables["org_units"].select(
            col("orgunit_internal_id").alias("orgunit")
        )

    @property
    def org_view(self) -> DataFrame:
        return org_views.org_view(self.tables["org_units"], self.tables["org_levels"])

    @property
    def mechanism_view(self) -> DataFrame:
        uid = col("uid").alias("attributeoptioncombouid")
        return self.active_mechanisms.select(
            uid, "mech_code", "mech_name", "prime_partner_name"
        )

    @property
    def element_view(self) -> DataFrame:
        view = elements.element_view(self.current_combos)
        return view if self.repeat_pairs else elements.deduplicate_element_view(view)
