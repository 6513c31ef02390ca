"""Shared source types and setup helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from gastally.config import AuditConfig
from gastally.plans.selection import select_bills
from gastally.plans.steps import AuditSteps
from gastally.sinks.store import Store
from gastally.sources.tables import Inputs
from gastally.storage import ScratchSpace


@dataclass(frozen=True)
class Subject:
    """The input tables and config for a query, optionally restricted to one bill per account.

    ``bills`` maps account IDs to file names. If set, other bills and the records of other accounts are excluded.
    """

    inputs: Inputs
    config: AuditConfig = field(default_factory=AuditConfig)
    bills: Mapping[int, str] | None = None


# A string is the path of a directory containing the input tables as ``<name>.parquet``.
Source = Subject | str


def resolve_subject(spark: SparkSession, source: Source) -> Subject:
    return source if isinstance(source, Subject) else Subject(Inputs(spark, source))


def build_steps(spark: SparkSession, source: Source) -> AuditSteps:
    subject = resolve_subject(spark, source)
    if subject.bills is None:
        return AuditSteps(subject.inputs, subject.config)
    return AuditSteps(
        select_bills(subject.inputs, subject.bills, ScratchSpace(spark)), subject.config
    )


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch space, which persists until the application ends."""
    return Store(spark, ScratchSpace(spark).path)
