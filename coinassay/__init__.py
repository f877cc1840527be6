"""Ingest cryptocurrency market listings with Spark and assess each coin's data reliability."""

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.session import build_session
from coinassay.sources.store import Store
from coinassay.sources.tables import Tables

__all__ = ["DEFAULT_RULES", "Rules", "Store", "Tables", "build_session"]
