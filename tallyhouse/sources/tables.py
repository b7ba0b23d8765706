"""The collection of source tables passed to operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.keys import ORG
from tallyhouse.lookups import build_key_filter

TENANT_SCOPED_TABLES = ("surveys", "segments", "filters", "responses")


class SurveyTables:
    """Lazily loaded source tables, accessed by name as in ``tables["responses"]``.

    A bucketed snapshot also provides ``counted_links``, with the same layout as its responses.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        load_counted_links: Callable[[], DataFrame | None] = lambda: None,
    ):
        self._load = cache(load_table)
        self._load_counted_links = cache(load_counted_links)

    @property
    def counted_links(self) -> DataFrame | None:
        return self._load_counted_links()

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def replacing(self, **overrides: DataFrame) -> SurveyTables:
        """Return a copy with the named tables replaced by ``overrides``."""
        return SurveyTables(
            lambda name: overrides[name] if name in overrides else self[name],
            lambda: None if "filterships" in overrides else self.counted_links,
        )

    def with_counted_links(self, links_df: DataFrame) -> SurveyTables:
        """Return a copy that uses ``links_df`` instead of ``filterships``, which becomes unreadable."""

        def load_table(name: str) -> DataFrame:
            if name == "filterships":
                raise KeyError(
                    "These tables have counted links in place of filterships."
                )
            return self[name]

        return SurveyTables(load_table, lambda: links_df)

    def for_surveys_of(self, batch_df: DataFrame) -> SurveyTables:
        """Return a copy with ``surveys`` filtered to the ``survey_id`` values of a small batch."""
        survey_filter = build_key_filter(
            batch_df.selectExpr("survey_id AS id"), ["id"], growing="id"
        )
        return self.replacing(surveys=survey_filter(self["surveys"]))

    def for_organizations(
        self, organizations: Sequence[int] | DataFrame | None
    ) -> SurveyTables:
        """Filter the tables to the given tenants; ``None`` selects all tenants.

        A list of ids becomes a predicate that is pushed down to the scans. A DataFrame with an
        ``organization_id`` column may be of any size and is applied as a semi-join.
        """
        if organizations is None:
            return self
        if isinstance(organizations, DataFrame):
            tenant_filter = build_key_filter(organizations, [ORG], growing=ORG)
        else:
            tenant_filter = methodcaller("where", F.col(ORG).isin(list(organizations)))

        def filter_links(links_df: DataFrame | None) -> DataFrame | None:
            if links_df is None:
                return None
            filter_ids_df = tenant_filter(self["filters"]).selectExpr("id AS filter_id")
            return build_key_filter(filter_ids_df, ["filter_id"], growing="filter_id")(
                links_df
            )

        def load_table(name: str) -> DataFrame:
            if name == "filterships":
                return filter_links(self[name])
            return (
                tenant_filter(self[name])
                if name in TENANT_SCOPED_TABLES
                else self[name]
            )

        return SurveyTables(load_table, lambda: filter_links(self.counted_links))
