"""Brute-force reference implementations of the library's distributed computations."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

import numpy as np

from tillhouse.functions.csv_fields import NULL_TOKENS

_HEADERS = [
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer id",
    "country",
]


def sets_by_key(pairs: Iterable[Sequence]) -> dict[object, set]:
    """Group (key, value) pairs into a set of values per key."""
    sets = defaultdict(set)
    for key, value in pairs:
        sets[key].add(value)
    return sets


def split_csv(line: str) -> list[str] | None:
    """Split a CSV line into fields one character at a time. Return None for an unclosed quote."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += char.replace('"', "")
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def read_csv_archive(
    archive: Iterable[Sequence],
) -> tuple[list[tuple], list[tuple], dict[str, bool]]:
    """Return the numbered accepted lines, the rejected lines, and whether each file's header is valid."""
    accepted, rejected, header_valid = [], [], {}
    for file_name, lines in groupby(sorted(archive), key=lambda row: row[0]):
        header = [
            field.strip().lower()
            for field in split_csv(next(lines)[2].decode("latin-1")) or []
        ]
        header_valid[file_name] = sorted(header) == sorted(_HEADERS)
        for _, line_no, raw in lines:
            text = raw.decode("latin-1")
            result = (
                _parse_line(text, header) if header_valid[file_name] else "bad_header"
            )
            if isinstance(result, str):
                rejected.append((file_name, line_no, result, text))
            else:
                accepted.append((len(accepted) + 1, file_name, *result))
    return accepted, rejected, header_valid


def edit_distance(a: str, b: str, max_distance: int) -> int:
    """Return the Levenshtein distance if it is within ``max_distance``, otherwise some value above that limit."""
    prefix_len = next(
        (index for index, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b:
        return len(a) + len(b)
    if max_distance < max(1, abs(len(a) - len(b))):
        return max_distance + 1
    return 1 + min(
        edit_distance(x, y, max_distance - 1)
        for x, y in [(a[1:], b[1:]), (a[1:], b), (a, b[1:])]
    )


def near_pairs(texts: Iterable[str]) -> list[tuple[str, str, int]]:
    """Find all pairs of texts within edit distance 2 by comparing every pair."""
    return [
        (a, b, distance)
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b, 2)) <= 2
    ]


def allocate_fifo(transactions: Iterable[Sequence]) -> list[tuple]:
    """Play (customer, code, time, is_return, src_order, units) through a queue of open sales."""
    queues, allocations = defaultdict(list), []
    for customer, code, _, is_return, src_order, units in sorted(transactions):
        if not is_return:
            queues[customer, code].append([src_order, units])
            continue
        for sale in queues[customer, code]:
            if allocated := min(units, sale[1]):
                allocations.append((src_order, sale[0], allocated))
                sale[1] -= allocated
                units -= allocated
        if units:
            allocations.append((src_order, None, units))
    return allocations


def upper_fence(values: Sequence[float]) -> float | None:
    """Return the upper outlier fence, Q3 + 3 * IQR, or None for empty input."""
    if not len(values):
        return None
    q1, q3 = np.quantile(values, [0.25, 0.75])
    return float(q3 + 3 * (q3 - q1))


def is_within_rank_error(
    estimate: float, values: Sequence[float], probability: float, error: float
) -> bool:
    """Check whether a quantile estimate is within the allowed rank error."""
    min_rank = sum(value < estimate for value in values)
    max_rank = sum(value <= estimate for value in values)
    return (
        min_rank <= (probability + error) * len(values) + 1
        and max_rank >= (probability - error) * len(values) - 1
    )


def area_under_roc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def _parse_line(text: str, header: list[str]) -> str | list:
    fields = split_csv(text)
    if not text:
        return "empty_line"
    if fields is None:
        return "open_quote"
    if len(fields) != 8:
        return "field_count"
    values = [
        None if (field := fields[header.index(name)]) in NULL_TOKENS else field
        for name in _HEADERS
    ]
    if values[3] is not None:
        if (
            not re.fullmatch("[+-]?[0-9]+", values[3])
            or not -(2**63) <= int(values[3]) < 2**63
        ):
            return "bad_quantity"
        values[3] = int(values[3])
    if values[5] is not None:
        try:
            values[5] = float(values[5])
        except ValueError:
            return "bad_price"
        if not math.isfinite(values[5]):
            return "bad_price"
    return values
