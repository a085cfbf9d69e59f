"""Privacy-filtered student directories and supporting data pipelines on Apache Spark."""

from rollbook.plans.directory import directory_extract
from rollbook.plans.requests import Request
from rollbook.policy import Policy
from rollbook.session import build_session
from rollbook.sources.records import Records

__all__ = ["Policy", "Records", "Request", "build_session", "directory_extract"]
