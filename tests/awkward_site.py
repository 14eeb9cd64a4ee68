"""A small synthetic review dataset covering edge cases that commonly break jobs.

It includes skewed keys (two popular businesses and two heavy users), businesses with identical user
sets, null, empty, padded and non-ASCII IDs, non-numeric ratings, and malformed lines.
"""

import json
import random
from pathlib import Path

from footfall.sources.schemas import TABLE_SCHEMAS
from tests.support import write_rows

USERS = ["", "u1 ", "U1", "ü", "￮", "😀", *(f"u{n}" for n in range(64))]
BUSINESSES = ["", "b1 ", "B1", 'q"t', "￮", "😀", *(f"b{n}" for n in range(74))]
HEAVY_USERS = USERS[-2:]
LANDMARKS = BUSINESSES[-2:]
TWINS = [f"twin{n}" for n in range(9)]
FILLER_IDS = [f"f{n}" for n in range(160)]

_STATES = ["AA", "AA", "BB", "aa", " AA", "", None, "01"]
_CITIES = ["Ashby", "ashby ", "Brill", "", None]
_CATEGORIES = ["Eating", "Tea", "Pots & Pans", "Crêpes", "", None]
_EDGE_CASE_STARS = [None, 0.0, -1.0, 10.0, float("nan"), float("inf")]
_DATES = [
    *(
        "2020-02-29 10:00:00",
        "2021-03-01",
        "2021-03-01",
        "2022-12-31 23:59:59",
        "2024-01-02",
    ),
    *("2021-02-30 12:00:00", "2021-3-4", "unknown", "", None),
]
_TEXTS = ["", "fine", 'two\nlines, "quoted"', "é😀 ", None]
_MALFORMED_JSON = [
    "",
    "   ",
    "[]",
    "null",
    "7",
    '{"review_id"',
    "retrying",
    '{"business_id":"b1"} x',
]


def write_site(folder: Path, seed: int = 1) -> str:
    """Generate all tables in the dataset and write them as Parquet."""
    rng = random.Random(seed)
    reviews = [_generate_review(rng, f"r{n}") for n in range(400)]
    tables = {
        "reviews": reviews + rng.sample(reviews, 20) + [reviews[0]] * 100,
        "businesses": [
            _generate_business(rng, business_id)
            for business_id in BUSINESSES[1::2] + TWINS + FILLER_IDS
        ],
        "visits": _generate_visits(rng),
        "basket_pairs": _generate_pairs(rng, n_circles=8, keenness=0.5),
        "interactions": _generate_pairs(
            rng, n_circles=8, keenness=0.75, with_heavy_users=False
        ),
        "ratings_train": _generate_ratings(
            rng, _generate_pairs(rng, n_circles=6, keenness=0.3)
        ),
        "ratings_val": _generate_ratings(rng, _generate_requests(rng)),
        "watched_sets": _generate_watched_sets(rng),
        "review_lines": _build_line_rows(rng, _generate_review_lines(rng)),
        "business_lines": _build_line_rows(rng, _generate_business_lines(rng)),
        "rating_lines": _build_line_rows(rng, _generate_rating_lines(rng)),
    }
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(folder)


def write_empty_site(folder: Path) -> str:
    """Write all tables without any rows."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", [], schema)
    return str(folder)


def _generate_stars(rng: random.Random) -> float | None:
    return rng.choice(
        _EDGE_CASE_STARS if rng.random() < 0.05 else [1.0, 2.0, 3.0, 4.0, 4.5, 5.0]
    )


def _generate_review(rng: random.Random, review_id: str) -> tuple:
    user = rng.choice([*USERS, None])
    business = rng.choice([*BUSINESSES, *LANDMARKS * 20, None])
    votes = (rng.choice([None, -1, 0, 3]) for _ in range(3))
    return (
        review_id,
        user,
        business,
        _generate_stars(rng),
        *votes,
        rng.choice(_TEXTS),
        rng.choice(_DATES),
    )


def _generate_business(rng: random.Random, business_id: str) -> tuple:
    name = rng.choice(
        [business_id] * 8 + ["Tea Room", " tea room", "Téa Room", "", None]
    )
    state = rng.choice(["AA", "aa "] if business_id in FILLER_IDS else _STATES)
    metrics = (
        rng.choice([3.5, None]),
        rng.choice([4, None]),
        rng.choice([1, 1, 0, None]),
    )
    categories = rng.choice(
        [None, [], *(rng.choices(_CATEGORIES, k=n) for n in (1, 3, 4))]
    )
    location = "1 Row", rng.choice(_CITIES), state, "007", 1.5, None
    return business_id, name, *location, *metrics, None, categories, None


def _generate_pairs(
    rng: random.Random, n_circles: int, keenness: float, with_heavy_users: bool = True
) -> list[tuple]:
    def get_visit_probability(user_idx: int, business_idx: int) -> float:
        is_heavy_user = with_heavy_users and USERS[user_idx] in HEAVY_USERS
        if is_heavy_user or BUSINESSES[business_idx] in LANDMARKS:
            return 0.7
        communities = {
            user_idx % n_circles,
            (user_idx + (user_idx % 9 == 0)) % n_circles,
        }
        return keenness if business_idx % n_circles in communities else 0.01

    pairs = [
        (user_id, business_id)
        for user_idx, user_id in enumerate(USERS)
        for business_idx, business_id in enumerate(BUSINESSES)
        if rng.random() < get_visit_probability(user_idx, business_idx)
    ]
    pairs += [(user, business) for user in ("u3", "u4") for business in TWINS]
    pairs += [
        ("u3", "near twin"),
        ("loner", "nook"),
        ("fan", LANDMARKS[0]),
        ("fan", LANDMARKS[1]),
    ]
    return [*pairs, *rng.sample(pairs, 30), (None, "b1"), ("u1", None), (None, None)]


def _generate_visits(rng: random.Random) -> list[tuple]:
    popular_visits = [
        (user, business)
        for user in USERS
        for business in FILLER_IDS[:5]
        if rng.random() < 0.95
    ]
    other_visits = [
        (user, business)
        for user in USERS
        for business in rng.sample(FILLER_IDS[5:], rng.randint(65, 80))
    ]
    return (
        popular_visits + other_visits + _generate_pairs(rng, n_circles=8, keenness=0.1)
    )


def _generate_requests(rng: random.Random) -> list[tuple]:
    users = [*USERS, *HEAVY_USERS * 15, "stranger", "loner", "fan", None]
    businesses = [*BUSINESSES, *LANDMARKS * 15, *TWINS, "unheard of", "nook", None]
    pairs = [(rng.choice(users), rng.choice(businesses)) for _ in range(400)]
    return [*pairs, ("stranger", "unheard of"), ("loner", "nook"), ("u3", TWINS[4])]


def _generate_ratings(rng: random.Random, pairs: list[tuple]) -> list[tuple]:
    return [
        (user, business, 5.0 if user == "u7" else _generate_stars(rng))
        for user, business in pairs
    ]


def _generate_watched_sets(rng: random.Random) -> list[tuple]:
    itemsets = [
        rng.choices(FILLER_IDS[:8] + LANDMARKS, k=rng.randint(1, 4)) for _ in range(20)
    ]
    return list(
        enumerate(
            [
                *itemsets,
                itemsets[0],
                None,
                [],
                [None],
                ["f0", None],
                ["f0", "unheard of"],
            ]
        )
    )


def _build_line_rows(rng: random.Random, lines: list[str]) -> list[tuple]:
    lines = lines + rng.sample(lines, 10)
    rng.shuffle(lines)
    return [(7 * n, f"day-{3 * n // len(lines)}", line) for n, line in enumerate(lines)]


def _serialize_row(
    rng: random.Random, table_name: str, row: tuple, edge_case_values: dict
) -> str:
    record = {
        name: value
        for name, value in zip(TABLE_SCHEMAS[table_name].names, row)
        if rng.random() < 0.97
    }
    if not abs(record.get("stars") or 0) < 100:
        record["stars"] = "five"
    if rng.random() < 0.5:
        name = rng.choice(list(edge_case_values))
        record[name] = rng.choice(edge_case_values[name])
    return json.dumps(record, ensure_ascii=rng.random() < 0.5)


def _generate_review_lines(rng: random.Random) -> list[str]:
    edge_case_values = {
        "user_id": [7, ["u1"]],
        "stars": ["4", True, 4],
        "useful": [2**31, 1.0, "3"],
        "text": [12, {"a": 1}],
        "date": [20240101],
        "Stars": [1],
    }
    reviews = (_generate_review(rng, f"r{rng.randrange(370, 430)}") for _ in range(150))
    return [
        _serialize_row(rng, "reviews", review, edge_case_values) for review in reviews
    ] + _MALFORMED_JSON


def _generate_business_lines(rng: random.Random) -> list[str]:
    edge_case_values = {
        "business_id": [5],
        "postal_code": [7],
        "latitude": ["north", 3],
        "is_open": [True],
        "attributes": ["free", {}, {"wifi": "no", "price_range": 2, "other": 1}],
        "categories": ["Eating, Tea", ["Tea", 3, None, "Tea"]],
        "hours": [[], {"monday": "8:30-17:0", "Sunday": "0:0-0:0"}],
    }
    businesses = (
        _generate_business(rng, rng.choice(BUSINESSES[-30:])) for _ in range(80)
    )
    return [
        _serialize_row(rng, "businesses", business, edge_case_values)
        for business in businesses
    ] + _MALFORMED_JSON


def _generate_rating_lines(rng: random.Random) -> list[str]:
    stars = [
        "1",
        "2.0",
        " 3.5 ",
        "4",
        "5.00",
        "05",
        "5.",
        ".5",
        "6",
        "1e0",
        "+3",
        "NaN",
        "",
    ]
    users = [*USERS[:20], "newcomer"]
    businesses = [*BUSINESSES[:16], *TWINS[:3], "fresh"]
    lines = [",".join(map(rng.choice, (users, businesses, stars))) for _ in range(200)]
    return [
        *lines,
        "user_id, business_id, stars",
        "",
        "u1,b1",
        "u1,b1,4,",
        "loner,fresh nook,3",
    ]
