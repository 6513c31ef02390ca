"""Pure-Python reference implementation of conversation repair, without segmentation, for verifying the operator."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def find_violations(messages):
    seen = set()
    for role, text in messages:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        else:
            yield (
                "duplicate"
                if (role, text) in seen
                else None if non_whitespace[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))


def find_min_cost_repair(messages):
    """Return the minimum (cost, audit, lines) repair, using dynamic programming over conversation suffixes.

    The state is the role of the preceding message.
    """

    def relax_insertions(best):
        for state in "saus" * 2:
            next_role = ROLE_TRANSITIONS[state][-1]
            cost, audit, lines = best[next_role]
            best[state] = min(
                best[state], (cost + 2, "I" + audit, [f"{ROLES[next_role]}:", *lines])
            )
        cost, audit, lines = best["u"]
        return best | {"": min(best[""], (cost + 2, "I" + audit, ["user:", *lines]))}

    best = relax_insertions(
        {state: (0 if state in ("", "a") else 99, "", []) for state in ROLE_TRANSITIONS}
    )
    for (role, text), violation in reversed(
        list(zip(messages, find_violations(messages)))
    ):
        transitions = {state: [(3, "D", state, [])] for state in ROLE_TRANSITIONS}
        for state in ROLE_TRANSITIONS if violation in (None, "truncated") else ():
            next_role = ROLE_TRANSITIONS[state][-1]
            transitions[state].append(
                (2 + bool(violation), "R", next_role, [f"{ROLES[next_role]}:{text}"])
            )
            if role and role[0] in ROLE_TRANSITIONS[state]:
                transitions[state].append(
                    (bool(violation), "K", role[0], [f"{role}:{text}"])
                )
        best = relax_insertions(
            {
                state: min(
                    (cost + best[dst][0], edit + best[dst][1], line + best[dst][2])
                    for cost, edit, dst, line in edges
                )
                for state, edges in transitions.items()
            }
        )
    return best[""]


def build_repair_reports(rows):
    """Yield one report dict per conversation from (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, *fields in rows:
        conversations[conv_id].append(
            (
                turn is not None,
                turn or 0,
                *(" " if field is None else field for field in fields),
            )
        )
    for conv_id, conv_rows in conversations.items():
        messages, turns = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        violations, (cost, audit, lines) = list(
            find_violations(messages)
        ), find_min_cost_repair(messages)
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        yield {
            "conv_id": conv_id,
            "gaps": gaps if gaps < 2**63 else None,
            **{
                violation: violations.count(violation)
                for violation in ("blank", "duplicate", "truncated")
            },
            "illegal": sum(
                a[:1] + b[:1] not in ("su", "ua", "au")
                for (a, _), (b, _) in pairwise(messages)
            ),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
            "lines": lines,
        }
