"""Select the files for an on-demand audit by file name, before any parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastally.errors import UnknownBillError
from gastally.operators.documents import filter_bill_files
from gastally.sources.invoice_xml import SELFBILL
from gastally.sources.tables import Inputs
from gastally.storage import ScratchSpace


def select_bills(
    inputs: Inputs, file_names: Mapping[int, str] | None, scratch: ScratchSpace
) -> Inputs:
    """Filter ``inputs`` to one bill per account plus all of that account's self-bills, since any may match the bill.

    Defaults to each account's first bill by name. If ``file_names`` is given, other accounts' records are also dropped.
    """
    if file_names is None:
        files = inputs["invoice_files"]
        selected_bills = scratch.stage(
            _get_first_bill_per_account(filter_bill_files(files)), "chosen"
        )
    else:
        inputs = inputs.of_accounts(file_names)
        files = inputs["invoice_files"]
        selected_bills = _get_bills_by_name(files, file_names, scratch)
    # Use invoice_id as the join key for bills to avoid skew if the join requires a shuffle.
    bills = filter_bill_files(files).join(selected_bills, "invoice_id", "left_semi")
    selfbills = files.where(F.col("folder") == SELFBILL).join(
        selected_bills, "account_id", "left_semi"
    )
    return inputs.with_tables(invoice_files=bills.unionByName(selfbills))


def _get_first_bill_per_account(bills: DataFrame) -> DataFrame:
    first_bill = F.min(F.struct("file_name", "invoice_id"))
    return bills.groupBy("account_id").agg(first_bill["invoice_id"].alias("invoice_id"))


def _get_bills_by_name(
    files: DataFrame, file_names: Mapping[int, str], scratch: ScratchSpace
) -> DataFrame:
    requested_files = files.sparkSession.createDataFrame(
        list(file_names.items()), "account_id long, file_name string"
    )
    selected_bills = scratch.stage(
        _get_first_bill_per_account(
            filter_bill_files(files).join(
                requested_files, requested_files.columns, "left_semi"
            )
        ),
        "chosen",
    )
    if unknown_bills := dict(
        requested_files.join(selected_bills, "account_id", "left_anti").collect()
    ):
        raise UnknownBillError(
            f"These are not XML bills of their accounts: {unknown_bills}"
        )
    return selected_bills
