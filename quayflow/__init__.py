"""Event analytics for ports, card issuers and retailers, on Apache Spark."""

from quayflow.session import build_session
from quayflow.streaming.options import Options

__all__ = ["Options", "build_session"]
