"""Command-line interface: one subcommand per batch job, ``watch`` for streaming and ``query`` for built-in queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Collection, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import functions as F

from gastally.config import AuditConfig, Market, Rates, Sites, Tolerances
from gastally.errors import AuditInputError
from gastally.plans.audit import audit_invoices, audit_recent, audit_selected
from gastally.plans.checks import CHECKS
from gastally.plans.ingest import ingest_invoices
from gastally.plans.payments import propose_payments
from gastally.plans.refresh import refresh_audit
from gastally.plans.sync import sync_audit
from gastally.plans.workpapers import save_workpapers
from gastally.queries import catalog
from gastally.queries.common import Subject
from gastally.session import build_session
from gastally.sinks.store import Store
from gastally.sources.invoice_folders import (
    read_invoice_folders,
    start_folder_listing,
    watch_invoice_folders,
)
from gastally.sources.tables import Inputs, watch_table
from gastally.streaming.feed import start_feed_upsert, start_net_sell_volume
from gastally.streaming.finals import start_final_allocations
from gastally.streaming.invoices import (
    get_retries_path,
    start_invoice_audit,
    start_invoice_ingest,
)

_MAX_DISPLAY_ROWS = 100

# Maps each stream to the input table it reads from its inbox directory.
_STREAM_TABLES = {
    "ingest": "invoice_files",
    "audit": "invoice_files",
    "feed": "trade_feed",
    "net-sales": "trade_feed",
    "finals": "dispatch",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gastally").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except AuditInputError as error:
        parser.exit(2, f"gastally: {error}\n")


def _run_audit(arguments: argparse.Namespace) -> None:
    bills = dict(arguments.bill) or None
    config = _build_config(arguments)
    inputs = _load_inputs(arguments, bills)
    store = _store(inputs, arguments)
    checks = [
        check
        for check in CHECKS
        if not arguments.check or check.name in arguments.check
    ]
    if bills or arguments.first_bills:
        status_df = audit_selected(inputs, store, bills, config, checks)
    elif arguments.since:
        status_df = audit_recent(inputs, store, arguments.since, config, checks)
    else:
        status_df = audit_invoices(inputs, store, config, checks)
    summary_df = (
        status_df.drop("invoice_id")
        if arguments.bill
        else status_df.groupBy("check_name", "status").count()
    )
    summary_df.orderBy(summary_df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_refresh(arguments: argparse.Namespace) -> None:
    config = _build_config(arguments)
    inputs = _load_inputs(arguments)
    counts_df = (
        refresh_audit(inputs, _store(inputs, arguments), config)
        .groupBy("check_name", "change")
        .count()
    )
    counts_df.orderBy(counts_df.columns).show()


def _run_sync(arguments: argparse.Namespace) -> None:
    config = _build_config(arguments)
    inputs = _load_inputs(arguments)
    changes_df = sync_audit(inputs, _store(inputs, arguments), config)
    counts_df = changes_df.groupBy("previous_status", "status", "changed").count()
    counts_df.orderBy(counts_df.columns).show()


def _run_payments(arguments: argparse.Namespace) -> None:
    config = _build_config(arguments)
    inputs = _load_inputs(arguments)
    proposal_df = propose_payments(inputs, _store(inputs, arguments), config)
    totals = [
        F.sum(name).alias(name) for name in proposal_df.columns if name.endswith("_eur")
    ]
    proposal_df.groupBy("decision").agg(F.count("*").alias("bills"), *totals).orderBy(
        "decision"
    ).show(truncate=False)


def _run_workpapers(arguments: argparse.Namespace) -> None:
    bills = dict(arguments.bill) or None
    config = _build_config(arguments)
    inputs = _load_inputs(arguments, bills)
    sheets_df = save_workpapers(inputs, _store(inputs, arguments), bills, config)
    sheets_df.orderBy("account_id", "sheet").show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_ingest(arguments: argparse.Namespace) -> None:
    inputs = _load_inputs(arguments)
    ingest_log_df = ingest_invoices(inputs["invoice_files"], _store(inputs, arguments))
    ingest_log_df.groupBy("status").count().orderBy("status").show()


def _run_watch(arguments: argparse.Namespace) -> None:
    config = _build_config(arguments)
    inputs = _load_inputs(arguments)
    interval = arguments.every
    store = _store(inputs, arguments)
    table = _STREAM_TABLES[arguments.stream]
    if not arguments.xml:
        stream_df = watch_table(
            inputs.spark, table, arguments.inbox, arguments.files_per_batch
        )
    elif table == "invoice_files":
        manifest_dir = f"{store.path}/_progress/manifest"
        retries_dir = get_retries_path(store)
        start_folder_listing(
            inputs.spark,
            arguments.inbox,
            manifest_dir,
            arguments.files_per_batch,
            interval,
            retries_dir,
        )
        stream_df = watch_invoice_folders(inputs.spark, arguments.inbox, manifest_dir)
    else:
        raise AuditInputError("--xml only applies to the streams 'ingest' and 'audit'")
    match arguments.stream:
        case "ingest":
            query = start_invoice_ingest(stream_df, store, interval)
        case "audit":
            query = start_invoice_audit(stream_df, inputs, store, config, interval)
        case "feed":
            query = start_feed_upsert(stream_df, store, config, interval)
        case "net-sales":
            query = start_net_sell_volume(stream_df, inputs, store, config, interval)
        case _:
            query = start_final_allocations(stream_df, inputs, store, config, interval)
    if interval:
        # The XML folder listing runs as a separate streaming query, and its failure must also stop the command.
        inputs.spark.streams.awaitAnyTermination()
    else:
        query.awaitTermination()


def _run_query(arguments: argparse.Namespace) -> None:
    config = _build_config(arguments)
    inputs = _load_inputs(arguments)
    result_df = catalog()[arguments.name](
        inputs.spark, Subject(inputs, config, dict(arguments.bill) or None)
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=False)


def _list_queries(_arguments: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:30}{query.__doc__}")


def _load_inputs(
    arguments: argparse.Namespace, account_ids: Collection[int] | None = None
) -> Inputs:
    inputs = Inputs(build_session(), arguments.input, dict(arguments.table))
    if arguments.invoice_folders:
        files_df = read_invoice_folders(
            inputs.spark, arguments.invoice_folders, account_ids
        )
        inputs = inputs.with_tables(invoice_files=files_df)
    if arguments.domestic_site or arguments.hub_internal_site:
        inputs = inputs.with_sites(arguments.domestic_site, arguments.hub_internal_site)
    return inputs


def _store(inputs: Inputs, arguments: argparse.Namespace) -> Store:
    return Store(
        inputs.spark,
        arguments.output,
        arguments.feed_by_day,
        arguments.account_buckets,
        arguments.schema,
    )


def _build_config(arguments: argparse.Namespace) -> AuditConfig:
    overrides = dict(arguments.set)
    sections = [
        section_cls(
            **{
                field.name: overrides.pop(field.name)
                for field in fields(section_cls)
                if field.name in overrides
            }
        )
        for section_cls in (Market, Rates, Tolerances, Sites)
    ]
    if overrides:
        raise AuditInputError(f"Unknown settings {sorted(overrides)}")
    return AuditConfig(*sections)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _parse_bill_selector(text: str) -> tuple[int, str]:
    account_id, file_name = _parse_key_value(text)
    return int(account_id), file_name


def _add_repeatable_option(
    parser, flag: str, metavar: str, help_text: str, **kwargs
) -> None:
    parser.add_argument(
        flag,
        action="append",
        default=[],
        metavar=metavar,
        help=f"{help_text}; repeatable",
        **kwargs,
    )


def _add_bill_option(parser) -> None:
    _add_repeatable_option(
        parser,
        "--bill",
        "ACCOUNT=FILE",
        "take only this bill of the account",
        type=_parse_bill_selector,
    )


def _build_source_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--input",
        metavar="FOLDER",
        help="folder that holds the input tables as NAME.parquet",
    )
    parser.add_argument(
        "--invoice-folders",
        metavar="ROOT",
        help="read invoices from ROOT/ACCOUNT/{bill,selfbill}/",
    )
    _add_repeatable_option(
        parser,
        "--table",
        "NAME=PLACE",
        "take one table from a path or from table:CATALOG_NAME",
        type=_parse_key_value,
    )
    _add_repeatable_option(
        parser,
        "--domestic-site",
        "CODE",
        "an end-user site, instead of the sites table",
    )
    _add_repeatable_option(
        parser,
        "--hub-internal-site",
        "CODE",
        "a site inside the hub, instead of the sites table",
    )
    _add_repeatable_option(
        parser,
        "--set",
        "NAME=VALUE",
        "a setting, as in capacity_pct=2 or settlement_sites=A,B",
        type=_parse_key_value,
    )
    return parser


def _build_job_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_source_parser()])
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="folder for the saved tables"
    )
    parser.add_argument(
        "--schema",
        metavar="NAME",
        help="also publish the results as tables of this catalog schema",
    )
    parser.add_argument(
        "--account-buckets",
        type=int,
        metavar="N",
        help="partitions per month in a new output folder",
    )
    parser.set_defaults(feed_by_day=False)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gastally", description="Audit gas transmission invoices."
    )
    subparsers = parser.add_subparsers(required=True)
    parents = [_build_job_parser()]

    audit = subparsers.add_parser(
        "audit", parents=parents, help="check bills and save the findings"
    )
    check_names = [check.name for check in CHECKS]
    _add_repeatable_option(
        audit,
        "--check",
        "NAME",
        f"run only this check ({', '.join(check_names)})",
        choices=check_names,
    )
    bill_filters = audit.add_mutually_exclusive_group()
    _add_bill_option(bill_filters)
    bill_filters.add_argument(
        "--first-bills",
        action="store_true",
        help="audit only each account's first bill by name",
    )
    bill_filters.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DAY",
        help="audit only bills received from DAY on",
    )
    audit.set_defaults(command=_run_audit)

    refresh = subparsers.add_parser(
        "refresh",
        parents=parents,
        help="recheck only what new files or late records touch",
    )
    refresh.set_defaults(command=_run_refresh)

    sync = subparsers.add_parser(
        "sync",
        parents=parents,
        help="refresh, and clear the rows of files that have been removed",
    )
    sync.set_defaults(command=_run_sync)

    payments = subparsers.add_parser(
        "payments",
        parents=parents,
        help="audit all bills and propose what to pay on each",
    )
    payments.set_defaults(command=_run_payments)

    workpapers = subparsers.add_parser(
        "workpapers",
        parents=parents,
        help="save all working tables behind chosen bills",
    )
    _add_bill_option(workpapers)
    workpapers.set_defaults(command=_run_workpapers)

    ingest = subparsers.add_parser(
        "ingest",
        parents=parents,
        help="land the billed quantities of new invoice files",
    )
    ingest.set_defaults(command=_run_ingest)

    watch = subparsers.add_parser(
        "watch", parents=parents, help="process what arrives in an inbox folder"
    )
    watch.add_argument("stream", choices=_STREAM_TABLES)
    watch.add_argument(
        "--inbox",
        metavar="FOLDER",
        required=True,
        help="folder in which Parquet files arrive",
    )
    watch.add_argument(
        "--xml",
        action="store_true",
        help="the inbox holds account folders of XML files instead",
    )
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '5 minutes'; else stop when done",
    )
    watch.add_argument("--files-per-batch", type=int, default=1000, metavar="N")
    watch.add_argument(
        "--feed-by-day",
        action="store_true",
        help="partition latest_feed by day, for large feeds",
    )
    watch.set_defaults(command=_run_watch)

    query = subparsers.add_parser(
        "query",
        parents=[_build_source_parser()],
        help="show or write a ready-made query",
    )
    query.add_argument("name", choices=catalog(), metavar="NAME")
    _add_bill_option(query)
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="new folder to write the result to, as Parquet",
    )
    query.add_argument(
        "--rows",
        type=int,
        default=20,
        metavar="N",
        help="rows to show without --output",
    )
    query.set_defaults(command=_run_query)

    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser
