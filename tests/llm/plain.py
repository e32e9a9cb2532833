"""Naive reference implementations used to verify operator output."""

import hashlib
from collections import defaultdict
from fractions import Fraction

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def periodic_runs(
    words: list[str], min_repeats: int = 4, min_length: int = 6
) -> list[tuple]:
    """Return `(start, length, period)` runs sorted by start and period, using the smallest period of each span."""
    period_by_span = {}
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        matches = word_ids[period:] == word_ids[:-period]
        starts, ends = (
            np.flatnonzero(np.diff(matches, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        is_long_enough = ends - starts + period >= max(min_length, min_repeats * period)
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist(), strict=True
        ):
            period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_repeats(words: list[str]) -> list[str]:
    runs = periodic_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def summarize_periodic_runs(words: list[str]) -> tuple:
    runs = periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *top_run_stats,
        sha256(serialized_runs),
        sha256(" ".join(collapse_repeats(words))),
    )


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the expected trie report rows, given a mapping of conversation id to `(role, text)` turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    totals, rows = {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_totals = ids_by_prefix[node], [
            totals[child] for child in children[node]
        ]
        saved_tokens = (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(
            leaves for leaves, _ in child_totals
        ) or 1, saved_tokens + sum(tokens for _, tokens in child_totals)
        terminal_digest = sha256(
            ",".join(
                str(conv_id)
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(node)
            )
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                len(child_totals),
                *totals[node],
                terminal_digest,
            )
        )
        children[node[:-1]].add(node)
    return rows
