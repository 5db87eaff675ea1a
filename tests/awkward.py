"""Small test tables dominated by edge cases. All data is synthetic and deliberately corrupted."""

from __future__ import annotations

import math
import random

from forecourt.functions.csv_text import BYTE_ORDER_MARK
from forecourt.layout import LEADS, SALES, Layout
from tests.support import hours_after_start

HOT_ID = "fleet"
EDGE_CASE_IDS = [
    None,
    "",
    "NA",
    "0",
    "007",
    "7",
    " 7",
    "na",
    "é",
    "\N{AUTOMOBILE}",
    "it's \\ ${x}",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NA",
    "0",
    "-0",
    " 3 ",
    "\t4\n",
    "3.00",
    "+2",
    "3.5E+01",
    ".5",
    "6.",
    "-1",
]
BAD_NUMBERS = [
    " NA",
    "na",
    " ",
    "1,000",
    "NaN",
    "inf",
    "1e999",
    "2d",
    "2F",
    "0x1p3",
    "４２",
    ".",
]
EDGE_CASE_LABELS = [
    None,
    "",
    "NA",
    " NA ",
    "\t",
    "Yes",
    "Male",
    "red",
    "yes\N{NO-BREAK SPACE}",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "NA",
    "0",
    "Ada",
    " Ada ",
    'O"Neil, \\',
    "two\nlines\r\n",
    "名",
]

LEAD_HEADER = ",".join(LEADS.headers.values())
LEAD_LINE = (
    '1,Ada,B,yes,1,2,3,4,5,6,7,8,9,10,33,Male,Single,2,intern,"25,000 to 34,999",1'
)


def _cells(rng: random.Random, layout: Layout, scale: int) -> dict:
    def generate_label(name: str) -> str | None:
        valid_label = rng.choice(list(layout.codes[name]))
        return rng.choices(
            [valid_label, f"\x00 {valid_label}\t", rng.choice(EDGE_CASE_LABELS)],
            [8, 1, 2],
        )[0]

    def generate_number() -> str | None:
        candidates = [
            str(scale * rng.randrange(1, 15)),
            rng.choice(EDGE_CASE_NUMBERS),
            rng.choice(BAD_NUMBERS),
        ]
        return rng.choices(candidates, [8, 2, 1.5 / len(layout.numbers)])[0]

    customer_id = rng.choices(
        [HOT_ID, rng.choice(EDGE_CASE_IDS), str(rng.randrange(100, 220))], [3, 1, 5]
    )[0]
    labels = {name: generate_label(name) for name in layout.labels}
    return (
        {"customer_id": customer_id}
        | labels
        | {name: generate_number() for name in layout.numbers}
    )


def _duplicate_and_number_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows, then assign every row a unique ``row_seq`` in random order, with gaps."""
    rows = rows + rng.sample(rows, len(rows) // 8)
    return [
        row | {"row_seq": seq}
        for row, seq in zip(rows, rng.sample(range(-50, 900), len(rows)))
    ]


def _make_uploads(prefix: str, bodies: list[str]) -> list[dict]:
    return [
        {"file_name": f"_{prefix} {n}/%41+é.csv.gz", "body": body}
        for n, body in enumerate(bodies)
    ]


def lead_uploads() -> list[dict]:
    quoted_header = ",".join(f'"{header}"' for header in LEADS.headers.values())
    names = [
        '"A ""x"", y"',
        '""',
        '""""',
        'A"da',
        '"Ada" ',
        ' "Ada"',
        '"Ada',
        "back\\",
        "a\rb",
    ]
    return _make_uploads(
        "leads",
        [
            "",
            BYTE_ORDER_MARK + "\r\n\n",
            LEAD_HEADER,
            f"{BYTE_ORDER_MARK}\n{quoted_header}\r\n\r\n{LEAD_LINE}\r\n{LEAD_LINE}\r",
            f"{BYTE_ORDER_MARK * 2}{LEAD_HEADER}\n{LEAD_LINE}",
            f"{LEAD_HEADER.lower()}\n{LEAD_LINE}\n",
            f" \n{LEAD_HEADER}\n{LEAD_LINE}\n",
            f"{LEAD_HEADER}\n \n{LEAD_LINE},\n{LEAD_LINE[:-2]}\n{',' * 20}\n{LEAD_HEADER}\n",
            "\n".join(
                [LEAD_HEADER, *[LEAD_LINE.replace("Ada", name) for name in names]]
            ),
            "\n".join(
                [LEAD_HEADER, LEAD_LINE.replace("Ada", '"' + 'note, "" ' * 9_000 + '"')]
            ),
        ],
    )


def sale_uploads() -> list[dict]:
    return _make_uploads(
        "sales",
        [
            "\n",
            "Customer ID,a,b\n1,2,3\n",
            "customer id,a,b,c\n1,2,3,4\n",
            'Customer ID,a,b,"c\n1,2,3,4\n',
            "Customer ID,a,b,c\n1,SO-1,sports,red\n,,,\n1,SO-1,sports,red,5\n",
            '"Customer ID",,,,Price,,"Engine, ""l"""\r\nNA,SO-2, 200S,Blue,1e4,"",NA\r\n1,"cut',
        ],
    )


def make_edge_case_tables(seed: int = 3) -> dict[str, list[dict]]:
    """Generate all tables, with a third of the rows skewed to one customer and many timestamp and score ties."""
    rng = random.Random(seed)

    def generate_timestamp():
        timestamps = [
            None,
            hours_after_start(-500_000.5),
            hours_after_start(720.0000001),
            hours_after_start(240 * rng.randrange(8)),
        ]
        return rng.choices(timestamps, [1, 1, 1, 9])[0]

    def generate_leads(count: int) -> list[dict]:
        return [
            _cells(rng, LEADS, 5)
            | {
                "first_name": rng.choice(EDGE_CASE_NAMES),
                "captured_at": generate_timestamp(),
            }
            for _ in range(count)
        ]

    def generate_sales(count: int) -> list[dict]:
        sale_refs = [None, "", "NA", "0", *[f"SO-{n}" for n in range(60)]]
        return [
            _cells(rng, SALES, 2_500)
            | {"sale_ref": rng.choice(sale_refs), "booked_at": generate_timestamp()}
            for _ in range(count)
        ]

    edge_case_scores = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        1.0,
        0.5,
        0.3,
        -1.0,
        99.0,
    ]
    score_rows = [
        {
            "customer_id": _cells(rng, SALES, 1)["customer_id"],
            "scorer": rng.choice(["a", "a", "a", "A", "NA", "", None]),
            "score": rng.choice([rng.choice(edge_case_scores), rng.random()]),
        }
        for _ in range(400)
    ]
    score_rows += [{"customer_id": HOT_ID, "scorer": "only buyers", "score": 0.2}] * 3
    score_rows += [
        {"customer_id": "nobody", "scorer": "no buyers", "score": s} for s in (0.1, 0.9)
    ]
    new_sales = _duplicate_and_number_rows(rng, generate_sales(90))
    return {
        "past_leads": _duplicate_and_number_rows(rng, generate_leads(200)),
        "new_leads": _duplicate_and_number_rows(rng, generate_leads(90)),
        "past_sales": _duplicate_and_number_rows(rng, generate_sales(160)),
        "new_sales": new_sales + rng.sample(new_sales, 20) + new_sales[:1] * 40,
        "outside_scores": score_rows,
        "lead_uploads": lead_uploads(),
        "sale_uploads": sale_uploads(),
    }
