"""A hospital claims data warehouse on Apache Spark: ETL, data quality, reporting and analytics."""

from claimhouse.model.rules import Rules
from claimhouse.runtime.session import build_session
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.namespace import Namespace

__all__ = ["Delivery", "Namespace", "Rules", "build_session"]
