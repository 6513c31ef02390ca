"""Brute-force reference implementation of the audit, in plain Python with exact fractions and nested loops.

It shares no code with the library and processes bills one at a time. Each attribute of
``BruteForce`` holds the expected rows for the corresponding query.
"""

from tests.brute_force.arrears import Arrears
from tests.brute_force.capacity import Capacity
from tests.brute_force.invoices import Invoices
from tests.brute_force.rows import Tables
from tests.brute_force.settlement import Settlement
