"""Daybook: an event warehouse on Spark, loaded daily from app and web sources."""

from daybook.session import build_session
from daybook.sources.snapshot import Snapshot
from daybook.sources.warehouse import Warehouse

__all__ = ["Snapshot", "Warehouse", "build_session"]
