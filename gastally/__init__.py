"""Audit gas transmission invoices against an account's own records using Spark."""

from gastally.config import AuditConfig, Market, Rates, Sites, Tolerances
from gastally.errors import AuditInputError, NoBillsError, UnknownBillError
from gastally.plans.ingest import ingest_invoices
from gastally.plans.steps import AuditSteps
from gastally.plans.workpapers import save_workpapers
from gastally.queries.common import Subject
from gastally.session import build_session
from gastally.sinks.store import Store
from gastally.sources.invoice_folders import read_invoice_folders
from gastally.sources.tables import Inputs

__all__ = [
    "AuditConfig",
    "AuditInputError",
    "AuditSteps",
    "Inputs",
    "Market",
    "NoBillsError",
    "Rates",
    "Sites",
    "Store",
    "Subject",
    "Tolerances",
    "UnknownBillError",
    "build_session",
    "ingest_invoices",
    "read_invoice_folders",
    "save_workpapers",
]
