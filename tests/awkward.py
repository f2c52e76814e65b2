"""Small synthetic input tables with data skew and edge-case values."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import at, staged_row
from voxmart import schema
from voxmart.plans.queries import DOCUMENTS

EDGE_CASE_AUTHORS = [
    "Noor",
    " Noor ",
    "noor",
    "Noor\t",
    "\N{NO-BREAK SPACE}Noor",
    "",
    "   ",
]
EDGE_CASE_AUTHORS += ["José", "Jose\N{COMBINING ACUTE ACCENT}"]
EDGE_CASE_AUTHORS += [
    "Autor desconocido",
    "O'Hara",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "bien",
    "Bien",
    'dijo "no", y ya;\nfin\\',
    "\N{GRINNING FACE}" * 100,
    "x" * 300,
]
EDGE_CASE_SCORES = [
    None,
    *map(
        Decimal,
        ["1", "2.5", "4.13", "5", "0.99", "5.01", "-999.99", "999.99", "3", "3"],
    ),
]
EDGE_CASE_PRODUCTS = [
    "Lamp",
    " Lamp ",
    "lamp",
    'Monitor 27"',
    "",
    "Publicación 7",
    "No especificado",
    "Ñu",
]
EDGE_CASE_SOURCES = {"PostgreSqlReviews": "RelationalDatabase", "007": "Csv", "": "Csv"}
EDGE_CASE_SOURCES |= {"a/b=c %20": "RestApi", "a b c 20": "Csv"}
EDGE_CASE_IDS = [
    "",
    "0",
    "7",
    " 7",
    "07",
    "a",
    "A",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
EDGE_CASE_IDS += [f"R{number}" for number in range(60)]
MALFORMED_METADATA = [
    "",
    "null",
    "[]",
    "7",
    '{"product": "Lamp"',
    '{"product": "Lamp"} x',
    "{'product': 'Lamp'}",
]

RAW_SCORES = [
    None,
    "",
    " ",
    "3",
    " +4 ",
    "5.",
    ".5",
    "4.125",
    "-4.125",
    "999.994",
    "999.995",
    "1" * 30,
    "0003",
    "9",
]
RAW_SCORES += [
    "1e2",
    "NaN",
    "cinco",
    "3,5",
    "3\n",
    "\t3",
    "-",
    ".",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "2",
    "1",
    "4",
]
RAW_TIMES = [
    None,
    "",
    "2024",
    "ayer",
    "2024-02-30T10:00:00",
    "2023-02-29T10:00:00Z",
    "2024-03-01T24:00:00Z",
]
RAW_TIMES += [
    "2024-03-01 10:00:00",
    "2024-03-01T10:00",
    "2024-03-01T10:00:00z",
    "2024-03-01T10:00:00+0400",
]
RAW_TIMES += 3 * [
    " 2024-02-29T10:00:00 ",
    "2024-03-31T22:30:00-04:00",
    "2024-01-01T00:10:00.9999999+05:30",
]
RAW_TIMES += 3 * [
    "1969-12-31T23:59:59.5Z",
    "2024-09-29T02:30:00",
    "1500-01-01T00:00:00Z",
]


def empty_tables() -> dict:
    return {table: [] for table in make_edge_case_tables(staged_rows=0)}


def make_edge_case_tables(staged_rows: int = 24_000) -> dict:
    """Build the input tables. Half of `staged_rows` share one hot key, enough for it to be split into slices."""
    choice = random.Random(5).choice
    created_times = [
        at("2024-01-31T23:59:59.999999") + timedelta(days=days)
        for days in (0, 1, 27, 28, 55, 56, 366, -20_000)
    ]
    created_times += [
        at("2026-03-25"),
        at("2026-03-24T23:59:59.999999"),
        at("2026-04-01T00:00:00.000001"),
    ]
    extraction_times = [
        at("2026-04-01"),
        at("2026-04-30T23:59:59.999999"),
        at("2026-05-01"),
        at("2026-07-15T12:00:00"),
    ]

    def make_metadata():
        keys = [
            choice(["product", "area", "postId", "Product", "postid", "channel"])
            for _ in range(choice([0, 1, 2, 3]))
        ]
        values = {
            key: choice([*EDGE_CASE_PRODUCTS, None, "7", " 7 ", 7]) for key in keys
        }
        return choice([json.dumps(values)] * 9 + [choice(MALFORMED_METADATA)])

    staged = []
    for i in range(staged_rows):
        staging_id = 2**33 + 3 * i
        extracted_at = choice(extraction_times)
        batch_fields = dict(
            extracted_at=extracted_at,
            batch_id=choice(["", "12", f"{extracted_at:%Y%m%d}"]),
        )
        if i % 2:
            text = f"version {i // 9_000}" if i % 500 > 2 else choice(EDGE_CASE_TEXTS)
            staged.append(
                staged_row(
                    staging_id,
                    "",
                    source_name="007",
                    content=text,
                    score=None,
                    **batch_fields,
                )
            )
        elif i % 24 == 0:
            source = choice(list(EDGE_CASE_SOURCES))
            staged.append(
                staged_row(
                    staging_id,
                    choice(EDGE_CASE_IDS),
                    source_name=source,
                    source_type=EDGE_CASE_SOURCES[source],
                    author_name=choice(EDGE_CASE_AUTHORS),
                    content=choice(EDGE_CASE_TEXTS),
                    score=choice(EDGE_CASE_SCORES),
                    source_created_at=choice(created_times),
                    metadata=make_metadata(),
                    **batch_fields,
                )
            )
        elif i % 48 == 2:
            staged.append({**staged[-2], "staging_id": staging_id, **batch_fields})
        elif i % 96 == 4:
            edge_index = i // 96
            email = f"box{edge_index // 2}@mail.example"
            contact = {
                "contact": choice(
                    [email, f" {email.upper()} "] * 12 + [None, "", "Ñ", "ñ"]
                )
            }
            author = choice(
                [f"Author {(edge_index + 1) // 2}"] * 30 + ["", "\N{GRINNING FACE}"]
            )
            staged.append(
                staged_row(
                    staging_id,
                    choice(EDGE_CASE_IDS),
                    author_name=author,
                    metadata=contact,
                    **batch_fields,
                )
            )

    loaded_at = at("2024-01-02")
    dates = [
        date(2024, 1, 31) + timedelta(days=offset)
        for offset in (0, 1, 3, 27, 28, 55, 56, 61, 400)
    ]
    dim_date_rows = [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.day,
            day.month,
            "mes",
            (day.month + 2) // 3,
            day.year,
        )
        + (1, "día", day.weekday() > 4)
        for day in dates
    ]
    natural_keys = random.Random(6).sample(
        [
            (source, key)
            for source in [*EDGE_CASE_SOURCES, "Retired"]
            for key in EDGE_CASE_IDS
        ],
        300,
    )
    staged_keys = {(row["source_name"], row["external_id"]) for row in staged}

    def make_fact(i, natural_key):
        unknown_keys = [-1] if natural_key in staged_keys else []
        dim_keys = (
            [row[0] for row in dim_date_rows[:-1]],
            [1, 2, 2, 3],
            [1, 1, 1, 2, 3, 2**40],
            [1, 1, 2, 3, 4],
        )
        values = (
            choice(EDGE_CASE_TEXTS),
            choice(EDGE_CASE_SCORES),
            choice(dates),
            loaded_at,
        )
        return (
            2**35 + 7 * i,
            *natural_key,
            *values,
            *(choice(3 * keys + [None] + unknown_keys) for keys in dim_keys),
        )

    def make_review(review_id):
        return (
            review_id,
            choice(EDGE_CASE_AUTHORS),
            choice(EDGE_CASE_TEXTS),
            choice(EDGE_CASE_SCORES[1:5]),
            choice(created_times),
            choice(EDGE_CASE_PRODUCTS),
        )

    def make_change(i):
        values = list(make_review(choice([*EDGE_CASE_IDS, "new", "New"])))
        values[3] = choice([values[3]] * 20 + EDGE_CASE_SCORES)
        return (
            2**32 + i,
            choice(range(70)),
            *(choice([value] * 60 + [None]) for value in values),
        )

    facts = [make_fact(i, natural_key) for i, natural_key in enumerate(natural_keys)]
    changes = [make_change(i) for i in range(160)]
    return {
        schema.STAGED_FEEDBACK: staged,
        schema.DIM_DATE: dim_date_rows,
        schema.DIM_SOURCE: [
            (1, "007", "RestApi", loaded_at),
            (2, "Retired", "Csv", loaded_at),
            (3, "", "Csv", loaded_at),
            (9, "Unused", "Csv", loaded_at),
        ],
        schema.DIM_AUTHOR: [
            (key, name, loaded_at, loaded_at)
            for key, name in zip([1, 2, 3, 4, 2**40], EDGE_CASE_AUTHORS)
        ],
        schema.DIM_PRODUCT: [
            (key, name, loaded_at, loaded_at)
            for key, name in enumerate(EDGE_CASE_PRODUCTS[:6], 1)
        ],
        schema.FEEDBACK_FACT: facts,
        schema.LEGACY_FACT: [row[:7] for row in facts[::2]],
        schema.REVIEWS: [
            make_review(review_id)
            for review_id in [*EDGE_CASE_IDS[:50], "only at the source"]
        ],
        schema.REVIEW_CHANGES: changes[::-1] + changes[::9],
        schema.SURVEY_ROWS: [
            (
                2**33 - i,
                choice([*EDGE_CASE_IDS, None]),
                choice([*EDGE_CASE_AUTHORS, None]),
                choice([*EDGE_CASE_TEXTS, None]),
            )
            + (
                choice(RAW_SCORES),
                choice(RAW_TIMES),
                choice([*EDGE_CASE_PRODUCTS, None]),
                choice(["SMS", " ", None]),
            )
            for i in range(900)
        ],
        schema.SURVEY_FILES: [
            (n, loaded_at, f"{n}.csv", ",", text)
            for n, text in enumerate([None, "", "a", "A"] * 3)
        ],
        schema.COMMENT_RESPONSES: [],
        DOCUMENTS: [
            (
                n,
                choice([*EDGE_CASE_TEXTS, None]),
                choice(["es", " ", None]),
                choice([*EDGE_CASE_AUTHORS, None]),
            )
            for n in range(30)
        ],
    }
