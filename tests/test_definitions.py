"""Tests that queries are consistent with their SQL definitions."""

import pytest

from tallyhouse import catalog
from tallyhouse.definitions import list_sql_queries


def test_every_sql_definition_has_a_registered_job():
    assert set(list_sql_queries()) <= set(catalog.ALL_JOBS)
