"""Freight cost reporting, auditing and reconciliation on Spark."""

from haulbook.config import FiscalQuarter, ReportConfig, Scope
from haulbook.session import build_session
from haulbook.sources.readers import Locations

__all__ = ["FiscalQuarter", "Locations", "ReportConfig", "Scope", "build_session"]
