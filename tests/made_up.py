"""Input tables for the tests. All countries, goods, amounts and malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from lanescope.sources.schemas import SCHEMAS

COUNTRIES = [
    (1, "Alpha", "AA", "AAA"),
    (2, "Beta", "BB", "BBB"),
    (3, "Beta (old)", "BB", "BBB"),
    (4, "Gamma, Union of", None, "GGG"),
    (5, 'Delta "League"', "NA", "DDD"),
    (6, "CÃ´te d'Est", "", "EEE"),
    (7, "Zeta", "AA", "ZZZ"),
    (8, "Theta", "TH", "TTT"),
    (2**40, "Iota", "IO", "III"),
]
ALIAS_OVERRIDES = [("old delta", "DDD"), ("theta", "ZZZ"), ("ghost", "XXX")]
BLOC_MEMBERS = [
    ("EU", "BBB"),
    ("EU", "BBB"),
    ("EU", "EEE"),
    ("EU", "YYY"),
    ("EFTA", "EEE"),
    ("EFTA", "GGG"),
    ("OTHER", "DDD"),
]

GOOD_CODES = [
    ("garments", "61"),
    ("Garments", "6109.10.0010"),
    ("Garments", "6109.10"),
    ("Gloves", "6116.91"),
    ("Gloves", "6116.91"),
    ("Mittens", "6116.91.0000"),
    ("Mittens", "7108.13"),
    ("Gold", "7108 "),
    ("#1 Ore", "7"),
    ('Coffee, "green"', "0901"),
    ("Two\nLines", "090"),
    ("Milk", "04"),
    ("Rubber", "40"),
    ("Zeros", "0"),
    ("Textiles", "50-63"),
    ("Produce", "07 - 09"),
    ("Produce", "08"),
    ("Backwards", "63-50"),
    ("Uneven", "6-109"),
    ("?", "9503"),
    ("Toys", "none"),
    ("Toys", None),
    (None, "52"),
]

_LISTED_COUNTRIES = [
    "Alpha",
    "ALPHA!",
    " aaa ",
    "AA",
    "Beta",
    "Gamma Union of",
    "NA",
    "Côte d'Est",
    "Old Delta",
    "Theta",
    "Ghost",
    "Iota",
    "Alhpa",
    "Nowhere",
    "",
    None,
]
_LISTED_GOODS = [
    "Garments",
    "garments ",
    "Gloves",
    "Mittens",
    "Gold",
    "#1 Ore",
    'Coffee, "green"',
    "Two\nLines",
    "Two\r\nLines",
    "Milk\\",
    "Rubber",
    "Zeros",
    "Textiles",
    "Produce",
    "Backwards",
    "Uneven",
    "Toys",
    "Glovs",
    "Z",
    "",
    None,
]
_FLAG_VALUES = ["X", "X", "X", None, None, None, None, "x", "X ", ""]
_PRODUCTS = [
    "610910",
    "610910",
    "610910",
    "6109.10",
    " 610910 ",
    "611691",
    "610990",
    "710812",
    "710813",
    "090111",
    "071080",
    "71080",
    "040211",
    "400110",
    "520100",
    "950300",
    "080810",
    "000000",
    "7",
    "61",
    "HS 6116.91.9015 (mixed)",
    "６１０９１０",
    "TOTAL",
    "",
    None,
]
_COUNTRY_CODES = [1, 1, 1, 2, 2, 3, 4, 4, 5, 6, 6, 7, 8, 2**40, 99, None]
_YEARS = (
    [2024] * 8 + [2023] * 3 + [2016, 2017, 2018, 2019, 2020, 2021, 2022, 2025, None]
)
_AMOUNTS = [
    "0.5",
    "1.5",
    "2.5",
    "1",
    "1",
    "10",
    "0.003",
    "0.03",
    "1.001",
    "1234567.4",
    "0",
    "-0.4",
    "-3",
    None,
]
_FEED_START_TIME = datetime(2025, 1, 31, 22, tzinfo=timezone.utc)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables from small value pools so that ties, duplicates, nulls and nested codes are common."""
    rng = random.Random(seed)
    risk_list = _random_listings(rng, 70)
    flows = [_random_flow(rng) for _ in range(2000)]
    flows += [(2024, 1, 2, "610910", Decimal(1), Decimal("0.5"))] * 1000
    rng.shuffle(flows)
    return {
        "trade_flows": flows,
        "countries": COUNTRIES,
        "risk_list": [
            *risk_list,
            *risk_list[:10],
            ("Alpha", "Garments", None, "X", None),
        ],
        "good_codes": GOOD_CODES,
        "alias_overrides": ALIAS_OVERRIDES,
        "bloc_members": BLOC_MEMBERS,
        "risk_editions": [
            *[
                (year, *row)
                for year in (2018, 2020, 2024, 2026)
                for row in _random_listings(rng, 50)
            ],
            (2022, "Alpha", "Gold", "X", None, None),
        ],
        "watch_rules": _random_watch_rules(rng),
        "flow_revisions": _random_revisions(rng),
        "trade_lines": _make_trade_lines(rng),
        "lookup_lines": _make_lookup_lines(risk_list),
    }


def _random_amount(rng: random.Random) -> Decimal | None:
    text = rng.choice(_AMOUNTS)
    return text and Decimal(text)


def _random_flow(rng: random.Random) -> tuple:
    exporter, importer = rng.choices(_COUNTRY_CODES, k=2)
    return (
        rng.choice(_YEARS),
        exporter,
        importer,
        rng.choice(_PRODUCTS),
        _random_amount(rng),
        _random_amount(rng),
    )


def _random_listings(rng: random.Random, count: int) -> list[tuple]:
    return [
        (
            rng.choice(_LISTED_COUNTRIES),
            rng.choice(_LISTED_GOODS),
            *rng.choices(_FLAG_VALUES, k=3),
        )
        for _ in range(count)
    ]


def _random_watch_rules(rng: random.Random) -> list[tuple]:
    origins = ["AAA", "AAA", "BBB", "GGG", "aaa", "XXX", None]
    codes = [*_PRODUCTS, "6", "610", "6109", "71", "0"]
    rules = [
        (
            watchlist_id,
            rng.choice(origins),
            rng.choice(_LISTED_GOODS),
            rng.choice(codes),
        )
        for watchlist_id in range(25)
        for _ in range(rng.choice([1, 3, 40]))
    ]
    duplicates = [
        (watchlist_id + 25, *rule) for watchlist_id, *rule in rules if watchlist_id < 5
    ]
    near_duplicates = [
        (watchlist_id + 50, *rule)
        for index, (watchlist_id, *rule) in enumerate(rules)
        if index % 6
    ]
    return [
        *rules,
        *duplicates,
        *near_duplicates,
        (100, None, "Gold", "7108"),
        (101, "AAA", "Gold", "none"),
    ]


def _random_revisions(rng: random.Random) -> list[tuple]:
    """Generate a shuffled revision feed.

    It includes duplicates, tied timestamps, a month without events, and boundary values for event gaps and arrival delays.
    """
    microsecond = timedelta(microseconds=1)
    half_hour = timedelta(minutes=30)
    day = timedelta(days=1)
    revisions = []
    for revision_id in rng.sample(range(10_000), 900):
        published_at = (
            _FEED_START_TIME
            + rng.choice([0, 89]) * day
            + rng.randrange(40) * half_hour
            + rng.randrange(2) * microsecond
        )
        received_at = published_at + rng.choice(
            [
                microsecond,
                microsecond,
                half_hour,
                -half_hour,
                day,
                day + microsecond,
                40 * day,
            ]
        )
        operation = rng.choice(["upsert"] * 7 + ["delete"] * 3 + ["UPSERT", "hold"])
        flow = _random_flow(rng)
        if rng.random() < 1 / 3:
            flow = (2024, 1, 2, "610910", *flow[4:])
        elif rng.random() < 0.2:
            flow = (*flow[:3], "610999", *flow[4:])
        revisions.append((revision_id, published_at, received_at, operation, *flow))
    revisions += rng.sample(revisions, 100)
    rng.shuffle(revisions)
    return revisions


def _to_csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _number_lines(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_trade_lines(rng: random.Random) -> list[tuple]:
    flows = [
        flow
        for flow in (_random_flow(rng) for _ in range(900))
        if flow[1] in (1, 4, 99, None)
    ]
    malformed_lines = [
        "",
        "\r",
        " ",
        "t,i,j,k,v,q",
        "2024,1,2,610910,1",
        "2024,1,2,610910,1,1,1",
        '2024,1,2,"6109',
        '2024,1,2,61"09,1,1',
        '2024,1,2,"61"09,1,1',
        "2024,-1,2,610910,1,1",
        "2024,1234567890,2,610910,1,1",
        '2024,"1,2",,610910,1,1',
        "2024,1,2,610910,1.0001,1",
        "2024,1,2,610910,1.,1",
        "2024,1,2,610910,1e3,1",
        "2024,1,2,610910,na,1",
        '2024,1,2,610910,"1,2",',
        "2024,1,2,610910,1,1\r\r",
        "2024\t,1,2,610910,1,1",
    ]
    valid_lines = [
        ' 2024 , 01 ,"2", "6109.10" ," NA ",\r',
        "2024,1,2,610910,123456789012.345,-0.5",
        "2030,1,2,61,1,1",
    ]
    notes = ['a, "b"', "c:\\", 'x""' * 5000, ""]
    return [
        *_number_lines(
            {
                "plain.csv": [
                    "t,i,j,k,v,q",
                    *map(_to_csv_line, flows[::2]),
                    *malformed_lines,
                    *valid_lines,
                ],
                "noted.csv": [
                    '\N{BYTE ORDER MARK}note,q,v, k ,"j",i,t\r',
                    *[
                        _to_csv_line([rng.choice(notes), *reversed(flow)]) + "\r"
                        for flow in flows[1::2]
                    ],
                ],
                "no_product.csv": ["t,i,j,product,v,q", "2024,1,2,610910,1,1", ""],
                "twice.csv": ["t,i,j,k,v,q,q", "2024,1,2,610910,1,1,1"],
                "capitals.csv": ["T,I,J,K,V,Q", "2024,1,2,610910,1,1"],
                "blank_header.csv": ["", "t,i,j,k,v,q"],
                "broken_header.csv": ['t,i,j,k,v,q,"', "2024,1,2,610910,1,1,"],
            }
        ),
        ("headless.csv", 2, "2024,1,2,610910,1,1"),
    ]


def _make_lookup_lines(risk_list: list[tuple]) -> list[tuple]:
    def format_table(table: str, rows: list[tuple]) -> list[str]:
        return [
            line
            for line in map(_to_csv_line, [SCHEMAS[table].names, *rows])
            if "\n" not in line
        ]

    extra_lines = [
        "1,Alpha Prime,AP,ZZZ",
        "1,Alpha,AA,AAA",
        "8,Theta,TH,BBB",
        "x,Bad,XB,XBB",
        "2,None,XN,",
        "9,Short",
    ]
    return _number_lines(
        {
            "countries.csv": [*format_table("countries", COUNTRIES), "", *extra_lines],
            "risk_list.csv": [
                line + "\r"
                for line in [
                    *format_table("risk_list", risk_list),
                    "Alpha,Garments ,,X,",
                ]
            ],
            "good_codes.csv": [
                "\N{BYTE ORDER MARK}hts_code_us,note,good",
                '52,,"Gold',
                '"",,Gold',
            ]
            + [
                _to_csv_line([code, "", good])
                for good, code in GOOD_CODES
                if good != "Two\nLines"
            ],
            "unrelated.csv": ["a,b", "1,2"],
        }
    )
