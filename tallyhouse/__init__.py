"""Multi-tenant staff-survey reporting and analytics on PySpark."""

from tallyhouse.session import create_session
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.tables import SurveyTables

__all__ = ["SurveyTables", "create_session", "read_tables"]
