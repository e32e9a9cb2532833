"""Small tables that cover edge cases. All data is synthetic, including the malformed lines."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise, permutations
from pathlib import Path
from xml.sax.saxutils import escape

from tests.support.tables import write_tables

RANDOM_GRAPH_IDS = [f"v{number:02d}" for number in range(30)]
CLIQUE = [f"k{number}" for number in range(11)]
CHAIN = [f"c{number:02d}" for number in range(12)]
# Near-duplicates by case, whitespace and Unicode form; two ids that UTF-8 and UTF-16 sort differently; unwritable ids.
EDGE_CASE_IDS = [
    "V00",
    "v00 ",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "ｋ",
    "\U00010330",
    "",
    " #hash",
    "tab\tbed",
    "x" * 310,
]
DISCONNECTED_IDS = ["ring0", "ring1", "ring2", "source", "sink", "loner", "looper"]
VERTICES = [
    "hub",
    *RANDOM_GRAPH_IDS,
    *CLIQUE,
    *CHAIN,
    *EDGE_CASE_IDS,
    *DISCONNECTED_IDS,
]
ACTIVE_IDS = ["hub", *RANDOM_GRAPH_IDS, *EDGE_CASE_IDS]

TITLES = [
    *(f"Page {number}" for number in range(14)),
    "page 0",
    "Page 0 ",
    'A & "B" <c>',
    "back\\slash",
    "é",
    "",
]
EDGE_CASE_BODIES = [
    "\\N",
    "",
    "<a><link><target>Page 1</target></link>",
    "<a>&nbsp;</a>",
    "<a/><b/>",
    "<w:link><w:target>Page 1</w:target></w:link>",
    "<link><target>Page 0</target></link>",
    "<a><!-- <link><target>Page 2</target></link> --><Link><target>Page 2</target></Link></a>",
    "<a><link><link><target>Page 3</target></link><target>Page <b>4</b></target><target/></link></a>",
    '<a xmlns:w="u"><w:link><w:target><![CDATA[Page 5]]></w:target></w:link></a>',
    "<a><link><x><target>no</target></x></link></a>",
    "<a><link><target>two\\nlines</target></link></a>",
]


def write_edge_case_tables(directory: Path) -> None:
    rng = random.Random(7)
    edges = _generate_edges(rng)
    write_tables(
        directory,
        graph_vertices=_vertices(rng),
        graph_edges=edges,
        edge_changes=_generate_changes(rng, edges),
        vertex_messages=_generate_messages(rng),
        vertex_topics=[
            (
                i,
                rng.choice([*ACTIVE_IDS, "ghost"]),
                rng.choice([*"abcdefghijk", None]),
                i % 5 == 0,
            )
            for i in range(40)
        ],
        route_requests=[
            *((i, *rng.choices([*VERTICES, "ghost", None], k=2)) for i in range(40)),
            *[(40, "loner", "loner"), (41, "ghost", "ghost"), (42, None, None)],
        ],
        start_vertices=[
            ("v01", 0),
            ("v01", 0),
            ("v02", 90),
            ("v02", 4),
            ("c00", None),
            ("ghost", 0),
            ("loner", -3),
        ],
        article_lines=_with_line_numbers(_generate_dump_lines(rng)),
        article_updates=_generate_edits(rng),
        graph_lines=_with_line_numbers(_generate_graph_text(rng)),
    )


def _random_timestamp(
    rng: random.Random, days: int, start: datetime = datetime(2024, 7, 1)
) -> datetime:
    return start + timedelta(days=rng.randrange(days), hours=rng.choice([0, 23]))


def _with_line_numbers(lines: list[str]) -> list[tuple[int, str]]:
    """Assign non-consecutive line numbers and return the rows in reverse order."""
    return [(3 * i + 1, line) for i, line in enumerate(lines)][::-1]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 5)


def _vertices(rng: random.Random) -> list[tuple]:
    invalid_vectors = [
        None,
        [],
        [1.0] * 7,
        [1.0] * 7 + [None],
        [1.0] * 7 + [float("nan")],
        [float("-inf")] * 8,
        [1.0] * 9,
    ]
    return [
        (
            vertex,
            rng.choice(["north", "North", "south", None]),
            rng.choice([None, -50, 3, 40, 700, 5_000_000_000 + i]),
            rng.random() < 0.5,
            (
                invalid_vectors[i // 4 % len(invalid_vectors)]
                if i % 4 == 0
                else [rng.randrange(64) / 8 for _ in range(8)]
            ),
            rng.choice([None, (datetime(2020, 1, 1), Decimal("1.50"), ["tag"])]),
        )
        for i, vertex in enumerate(VERTICES)
    ]


def _generate_edges(rng: random.Random) -> list[tuple]:
    pairs = [tuple(rng.choices(ACTIVE_IDS, k=2)) for _ in range(90)]
    pairs += [(rng.choice(RANDOM_GRAPH_IDS), "hub") for _ in range(60)] + [
        ("v03", target) for target in RANDOM_GRAPH_IDS
    ]
    pairs += [
        *permutations(CLIQUE, 2),
        ("v04", "k0"),
        ("source", "v05"),
        ("v06", "sink"),
        ("looper", "looper"),
    ]
    pairs += [("ring0", "ring1"), ("ring1", "ring2"), ("ring2", "ring0")]
    pairs += [
        ("v07", "ghost"),
        ("ghost", "ring0"),
        ("ring0", "ghost"),
        ("phantom", "phantom"),
    ]
    weights = [None, 0, -1, 3_000_000_000, *range(1, 12)]
    edges = [
        (*pair, rng.choice(weights), _random_timestamp(rng, 12, datetime(2024, 5, 23)))
        for pair in pairs
    ]
    edges += [(*pair, 1, datetime(2024, 3, 1)) for pair in pairwise(["source", *CHAIN])]
    edges += [("v08", "v09", 2, None), ("v10", "v10", 0, None)]
    rng.shuffle(edges)
    return _with_duplicates(rng, edges)


def _generate_changes(rng: random.Random, edges: list[tuple]) -> list[tuple]:
    pairs = [edge[:2] for edge in rng.sample(edges, 40)] + [
        ("v01", "ring0"),
        ("v02", "ghost"),
        ("sink", "v01"),
    ]
    operations = ["put", "put", "drop", "drop", "PUT", None]
    changes = [
        (
            i,
            _random_timestamp(rng, 3),
            rng.choice(operations),
            *rng.choice(pairs),
            rng.choice([None, -2, 0, 1, 30]),
        )
        for i in range(90)
    ]
    latest_ts = datetime(2024, 7, 9)
    return _with_duplicates(
        rng,
        [
            *changes,
            (90, latest_ts, "drop", "c08", "c09", None),
            (91, latest_ts, "put", "v01", "ring0", 1),
        ],
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    targets = [*ACTIVE_IDS, "ghost", *["hub"] * 20]
    payloads = [None, -9, 0, 5, 5, 80, 4_000_000_000]
    messages = [
        (
            i,
            rng.choice(targets),
            rng.choice([*ACTIVE_IDS, "ghost", None]),
            rng.choice(payloads),
            _random_timestamp(rng, 20),
        )
        for i in range(120)
    ]
    return _with_duplicates(
        rng, [*messages, (120, "loner", "loner", None, datetime(2024, 7, 2))]
    )


def _article(rng: random.Random, title: str, body: str | None = None) -> str:
    if body is None:
        targets = rng.choices(
            [*TITLES, "Missing", *["Page 0"] * 12], k=rng.randrange(6)
        )
        body = "<article>" + "\\n".join(
            f"<link><target>{escape(target)}</target></link>" for target in targets
        )
        body += "</article>"
    return f"1\t{title}\t2024-01-01\t{body}" + (
        rng.choice(["", "\t\t", "\ttext\tmore"]) if body else "\ttext"
    )


def _generate_dump_lines(rng: random.Random) -> list[str]:
    lines = [_article(rng, title) for title in TITLES + TITLES[:4]]
    lines += [
        _article(rng, f"Odd {i}", body) for i, body in enumerate(EDGE_CASE_BODIES)
    ]
    return [
        "",
        "1\tPage 1\tshort",
        "1\tPage 2\ttrailing\t\t",
        *lines,
        lines[0],
        _article(rng, "Page 3", "<cut"),
    ]


def _generate_edits(rng: random.Random) -> list[tuple]:
    titles = [*TITLES[:8], "Missing", "Fresh"]
    lines = [
        _article(rng, rng.choice(titles), rng.choice([*[None] * 20, *EDGE_CASE_BODIES]))
        for _ in range(30)
    ]
    edits = [(i, _random_timestamp(rng, 3), line) for i, line in enumerate(lines)]
    latest_ts = datetime(2024, 7, 9)
    return _with_duplicates(
        rng,
        [
            *edits,
            (30, latest_ts, "1\tPage 1\tshort"),
            (31, latest_ts, _article(rng, "Page 2", "\\N")),
        ],
    )


def _generate_graph_text(rng: random.Random) -> list[str]:
    vertex_ids = [f"t{i}" for i in range(12)] + ["7", "a#b", " t0"]
    lines = [
        "\t".join([*rng.choices(vertex_ids, k=2), str(rng.randrange(4))])
        for _ in range(50)
    ]
    lines += [f"{src}\t{dst}\t1" for src, dst in pairwise(["t0", *CHAIN])] + [
        CHAIN[-1],
        f"t0\t{CHAIN[-1]}\t500",
    ]
    lines += [
        "t0\t0",
        "t0\t5",
        "t5\t +02 ",
        "t1\tlow\t-4",
        "low\tfar\t2147483647\t\t",
        "far\tfarther\t2147483647",
    ]
    lines += [
        "farther\tis\tfour\tfields",
        "t2\tundeclared\t1",
        "island\tt0\t1",
        "\tt0\t1",
        "t3\t\t2",
    ]
    lines += ["", " \t ", "# comment", " \t#\tt0\t1"]
    lines += [
        "bad\tt0\t1.5",
        "bad\tn/a",
        "bad\t9223372036854775808",
        "bad\t1e3",
        "bad\t١",
        "bad\t- 1",
        "bad\t ",
    ]
    rng.shuffle(lines)
    return lines
