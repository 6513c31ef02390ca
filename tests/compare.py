"""Order-independent comparison of a DataFrame with expected rows."""

from collections import defaultdict
from math import isclose


def assert_rows_match(actual, expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order.

    Doubles must agree to 12 digits; all other values, and duplicate counts, must be equal.
    The expected rows are mappings, and may have more columns than ``actual``.
    """
    assert_same_rows(actual.dtypes, actual.collect(), expected)


def assert_same_rows(dtypes, actual_rows, expected_rows):
    exact_cols = [name for name, data_type in dtypes if data_type != "double"]
    double_cols = [name for name, data_type in dtypes if data_type == "double"]
    unmatched = defaultdict(list)
    for row in expected_rows:
        unmatched[tuple(row[name] for name in exact_cols)].append(
            {name: row[name] for name in exact_cols + double_cols}
        )
    unexpected = []
    for row in actual_rows:
        candidates = unmatched[tuple(row[name] for name in exact_cols)]
        match = next(
            (
                c
                for c in candidates
                if all(_is_close(row[n], c[n]) for n in double_cols)
            ),
            None,
        )
        if match is None:
            unexpected.append(row)
        else:
            candidates.remove(match)
    missing = [row for rows in unmatched.values() for row in rows]
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}; {len(missing)} missing, such as {missing[:2]}"


def _is_close(actual, expected):
    if actual is None or expected is None:
        return actual is expected
    return isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-13)


def to_sorted_tuples(rows, columns):
    """Return the given columns of a DataFrame or of collected rows as sorted tuples, nulls first."""
    collected = rows if isinstance(rows, list) else rows.collect()
    tuples = [tuple(row[name] for name in columns.split()) for row in collected]
    return sorted(
        tuples, key=lambda values: [(value is not None, value) for value in values]
    )


def group_by_account(df):
    """Collect a DataFrame and group its rows by account ID, for tests that use one account per case."""
    rows_by_account = defaultdict(list)
    for row in df.collect():
        rows_by_account[row.account_id].append(row)
    return rows_by_account
