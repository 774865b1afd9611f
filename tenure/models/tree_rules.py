"""Turn a fitted decision tree into a table of leaves and their rules.

Spark numbers the leaves of a tree from 0 in left-to-right (pre-order) order,
which is also the order in which ``toDebugString`` prints them; each printed
``If``/``Else`` line is one condition on the path. The text describes the
model, whose size is bounded by its depth, not by the data.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_COND = re.compile(r"^\s*(If|Else) \((.*)\)\s*$")
_LEAF = re.compile(r"^\s*Predict: (\S+)\s*$")
_SLOT = re.compile(r"slot (\d+)")
_SPLIT = re.compile(r"feature (\d+) (<=|>|in|not in) \{?([^}]*)\}?")


def real_values(categories: dict[int, dict[float, int]], means: list, stds: list) -> Callable[[str], str]:
    """Rewrite a condition on indexed, standardised slots in the units of the
    raw slots. ``categories`` gives the index of each standardised value of the
    slots that the tree treats as categorical."""

    def unscaled(slot: int, value: float) -> str:
        return f"{round(value * (stds[slot] or 0.0) + (means[slot] or 0.0), 4):.15g}"

    def rewrite(condition: str) -> str:
        slot, sign, numbers = _SPLIT.fullmatch(condition).groups()
        slot = int(slot)
        if "in" not in sign:
            return f"feature {slot} {sign} {unscaled(slot, float(numbers))}"
        # an index beyond the known ones stands for every value not seen in training
        known = {index: value for value, index in categories[slot].items()}
        listed = sorted(int(float(number)) for number in numbers.split(","))
        values = sorted((unscaled(slot, known[i]) for i in listed if i in known), key=float)
        return f"feature {slot} {sign} {{{', '.join(values + ['unseen'] * any(i not in known for i in listed))}}}"

    return rewrite


def leaf_rules(
    debug_string: str, names: list[str] | None = None, rewrite: Callable[[str], str] = str
) -> list[tuple[int, str]]:
    """(leaf index, rule) for every leaf of a single tree's debug string;
    with ``names``, each slot number is followed by its name. ``rewrite``
    changes each printed condition first."""
    path: list[tuple[int, str]] = []
    leaves: list[tuple[int, str]] = []
    for line in debug_string.splitlines()[1:]:
        depth = len(line) - len(line.lstrip(" "))
        cond = _COND.match(line)
        if cond:
            path = [(d, c) for d, c in path if d < depth]
            text = rewrite(cond.group(2)).replace("feature ", "slot ")
            if names:
                text = _SLOT.sub(lambda m: f"slot {m.group(1)} ({names[int(m.group(1))]})", text)
            path.append((depth, text))
            continue
        if _LEAF.match(line):
            path = [(d, c) for d, c in path if d < depth]
            rule = " AND ".join(c for _, c in path) or "always"
            leaves.append((len(leaves), rule))
    return leaves
