"""Small tables full of awkward rows. Everything here, the corrupted CSV lines too, is made up for the tests."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

HEADER = (
    b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
SKEWED_CUSTOMER_ID = 7

_BOUNDARY_DATES = [
    "2011-03-31",
    "2011-04-01",
    "2011-06-30",
    "2011-09-30",
    "2011-10-01",
    "2011-12-31",
    "2012-03-01",
]
_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59),
    datetime(2011, 3, 13, 2, 30),
    datetime(2013, 1, 31, 12),
    *(
        datetime.fromisoformat(day) + timedelta(microseconds=offset)
        for day in _BOUNDARY_DATES
        for offset in (-1, 0, 1)
    ),
]
_TEXTS = [
    None,
    "",
    " ",
    "Mug",
    " mug ",
    'a,"b"\\',
    "two\nlines\r\n",
    "\r",
    "見本 🎁",
    "007",
    "NULL",
    "#",
    "ab " * 3000,
]
_COUNTRIES = [
    None,
    "",
    "Other",
    "France",
    "france",
    "France ",
    "Spain",
    "Åland",
    "United Kingdom",
    "🎁",
    "ｚ",
]
_QUANTITIES = [None, 0, -1, -12, -(2**31), 2**31 - 1, *range(1, 20)]
_PRICES = [
    None,
    *map(
        Decimal,
        ["0", "-1.5", "0.001", "0.005", "2.345", "9999999.999", "1", "1", "2.5", "10"],
    ),
]

_FIELD_CHOICES = [
    ["1", "2", "3", "C4", ""],
    ["A", "a ", '"B"', '""'],
    [
        "Mug",
        '"Mug, ""red"""',
        "Caf\xe9 \\",
        "",
        "\x85",
        "Tea",
        "Cup",
        "Pot",
        "Jar",
        '"open',
        'in"side',
        "a,b",
    ],
    [
        "1",
        "12",
        "007",
        "-3",
        '"4"',
        "0",
        "",
        "999999999",
        "2",
        "3",
        "+1",
        "1.0",
        "1234567890",
    ],
    [
        "1/2/2011 3:04",
        "09/30/2011 00:00",
        "10/1/2011 0:00",
        "5/5/2011 23:59",
        "",
        "2/29/2011 1:00",
        "1/1/2011 24:00",
    ],
    [
        "1",
        "2.55",
        "0.001",
        "-1",
        "0",
        "",
        "9999999.999",
        "3",
        "4",
        "1.",
        "1e3",
        "1.2345",
    ],
    ["1", "2.0", "3", "4", "5", "6", "007", "999999999999999999", "", "8.00", "-9"],
]


def make_edge_case_tables():
    """Return rows by table name, covering nulls, duplicates, ties, extremes and skew (a third of rows on one key)."""
    rng = Random(1)
    sent_times = [datetime(2011, 10, 1), datetime(2012, 1, 1), datetime(2012, 2, 29)]
    return {
        "invoice_lines": _make_invoice_lines(rng, 900, 80),
        "invoice_feed": [
            (rng.randrange(9), rng.choice(sent_times), *line)
            for line in _make_invoice_lines(rng, 400, 100)
        ],
        "invoice_export": _make_export_lines(rng),
        "prior_features": [
            _make_feature_row(Random(max(customer_id, 40)), customer_id)
            for customer_id in range(120)
        ],
        "prior_scores": [
            _make_score_row(rng, customer_id) for customer_id in range(3, 150)
        ],
        "prior_holdout": _make_predictions(rng),
        "scenarios": [
            (1, *[None] * 6),
            (2, *[None] * 6),
            (3, 365, 100, 15_000, 500, 300, 100),
            (4, 1, 1, 10, 5, 1, 0),
        ],
        "campaign_plans": [
            (1, None, None, None),
            (2, 0, 5, 3),
            (3, 50, 5, 0),
            (4, 50, 60, 10**7),
            (5, 7, 30, -2),
        ],
    }


def _make_invoice_lines(rng, num_lines, num_customers):
    def make_line():
        random_time = datetime(2010, 12, 1) + timedelta(minutes=rng.randrange(560_000))
        return (
            rng.choice([None, "", "c1", "C1", *map(str, range(12))]),
            rng.choice([None, "", "A", "a", "A ", "10"]),
            rng.choice(_TEXTS),
            rng.choice(_QUANTITIES),
            rng.choice([random_time, rng.choice(_TIMES)]),
            rng.choice(_PRICES),
            (
                SKEWED_CUSTOMER_ID
                if rng.random() < 1 / 3
                else rng.choice([None, -1, 2**62, *range(num_customers)])
            ),
            rng.choice(_COUNTRIES),
        )

    random_lines = [make_line() for _ in range(num_lines)]
    sale_line = (
        "1",
        "A",
        "Mug",
        2,
        datetime(2011, 5, 1),
        Decimal("1.5"),
        SKEWED_CUSTOMER_ID,
        "France",
    )
    return_only_line = ("C9", "A", None, -2, datetime(2011, 5, 1), None, 201, "Spain")
    null_date_line = ("9", "A", None, 2, None, Decimal(1), 202, "Spain")
    null_strings_line = (
        None,
        None,
        None,
        2,
        datetime(2011, 9, 29, 10),
        Decimal(1),
        203,
        None,
    )
    return [
        *random_lines,
        *random_lines[:40],
        *[sale_line] * 60,
        return_only_line,
        null_date_line,
        null_strings_line,
    ]


def _make_export_lines(rng):
    def make_csv_lines(num_lines):
        return [
            ",".join(map(rng.choice, _FIELD_CHOICES)).encode("latin-1")
            for _ in range(num_lines)
        ]

    files = {
        "a.csv": [*make_csv_lines(600), b"", HEADER, b" "],
        "b+ c.csv": [b"", *make_csv_lines(60)],
        "none.csv": [],
    }
    return [
        (name, line_no, raw_line)
        for name, lines in files.items()
        for line_no, raw_line in enumerate([HEADER, *lines], 1)
    ]


def _make_feature_row(rng, customer_id):
    recency = rng.choice([0, 30, 31, 60, 61, 120, 121, 180, 181])
    frequency = rng.randrange(7)
    return (
        customer_id,
        recency,
        frequency,
        rng.choice([0.0, 9.99, 10.0, 100.0, 1_000.0, 10_000.0, 1e9]),
        rng.choice([None, 0.1, rng.random() * 100]),
        rng.choice([None, 1, 50]),
        None,
        rng.randrange(300),
        rng.choice([None, 0.0, 0.05, 0.35, 1.0]),
        6,
        2,
        *(rng.choice([0, 0, 1, None]) for _ in range(6)),
        int(customer_id % 3 == 0 or recency > 180),
    )


def _make_score_row(rng, customer_id):
    boundary_values = [0.0, 0.1, 0.4, 0.5, 0.7, 0.75, 1.0]
    probability = (
        0.9
        if customer_id == SKEWED_CUSTOMER_ID
        else rng.choice([*boundary_values, rng.random()])
    )
    monetary = rng.choice([0.0, 80.0, 120.0, 1_234_566.5, rng.random() * 1_000])
    recency = rng.choice([30, 31, 60, 61, 120, 121])
    return_rate = rng.choice([None, 0.0, 0.125])
    return customer_id, recency, rng.randrange(7), monetary, return_rate, probability


def _make_predictions(rng):
    def sample_probability():
        return rng.choice(
            [0.0, 0.1, 0.29, 0.5, 0.5, 0.57, 0.58, 0.8, rng.random() * 0.8]
        )

    model_names = ("forest", "Forest")
    two_class_rows = [
        (customer_id, name, rng.randrange(2), sample_probability())
        for name in model_names
        for customer_id in range(90)
    ]
    single_class_rows = [
        (customer_id, f"all {label}", label, sample_probability())
        for label in (0, 1)
        for customer_id in range(5)
    ]
    return [
        *two_class_rows,
        *single_class_rows,
        (1, "constant", 0, 1.0),
        (2, "constant", 1, 1.0),
    ]
