"""Test data for a small retail chain, with frequent data quality issues and edge cases.

All names, identity numbers and malformed messages are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

STORES = [f"ST-{number:07d}" for number in range(1, 11)] + [
    "st-0000001",
    "ST-0000002 ",
    "",
]
STORE_REFERENCES = STORES[:1] * 6 + STORES + ["ST-UNKNOWN"]
CODES = [f"N{number:03d}" for number in range(1, 11)] + ["n001", ""]
DOC_CODES = ["D-01", "D-02", "F-01", "F-02", "f-02", "", None]
PRODUCT_NAMES = [
    *"ABCDEFG",
    "a",
    "A ",
    "Café",
    "Café",
    "￮",
    "\U0001f35d",
    "",
    "x" * 101,
]
PERSON_NAMES = [
    "Ana",
    "Eli",
    " pad ",
    'O"Neil, jr',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
    "",
    "y" * 81,
]
QUANTITIES_KG = [
    Decimal(text)
    for text in "1 1 2 2.5 0.333 0.005 4.999 3 0 -1.5 750 9999999.999".split()
] + [None]
PRICES = [
    Decimal(text)
    for text in "2999.99 3000 3000 4500.55 6000 7000 0.01 0 -20 99999999.99".split()
] + [None]
DOC_PRICES = [
    2499.99,
    2500.0,
    3000.0,
    4000.0,
    6000.0,
    1.005,
    -1.0,
    99999999.995,
    1e30,
    None,
]
CACHED_PRICES = [
    "3000",
    "3000.0",
    "03000.00",
    "3000.001",
    "3000\n",
    " 3000",
    "-20",
    "1e3",
    "6000.",
    "",
    None,
]
BIRTH_DATE_STRINGS = [
    "1990-05-17",
    "2000-02-29",
    "1900-02-29",
    "1990-5-17",
    "1990-05-17\n",
    "17/05/1990",
    "",
    None,
]
BOUNDARY_TIMES = [
    datetime(2025, 5, 1),
    datetime(2025, 4, 30, 23, 59, 59, 999999),
    datetime(2026, 6, 1),
    datetime(2026, 6, 1, 0, 0, 0, 1),
    datetime(2026, 6, 9, 23, 59, 59),
    datetime(2026, 6, 10),
    datetime(2024, 6, 9),
    datetime(2024, 6, 8, 23, 59, 59),
    datetime(2026, 3, 8, 2, 30),
    datetime(1969, 12, 31, 23),
    None,
]
MALFORMED_MESSAGES = [
    '{"purchase_id": 7, "product',
    '{"product_code": "N001", "kg": 1} trailing',
    '{"product_code": "N001", "kg": 1}]',
    '{"product_code": "N001", "kg": 1},{"product_code": "N001", "kg": 1}',
    '[{"product_code": "N001", "kg": 1}]',
    "{'product_code': 'N001', 'kg': 1}",
    '{"product_code": 7, "kg": 1}',
    '{"product_code": "N001", "kg": "1"}',
    '{"product_code": "N001", "kg": null}',
    '{"product_code": "N001", "kg": -10000000}',
    '{"PRODUCT_CODE": "N001", "kg": 1}',
    "null",
    "",
    None,
]
EDGE_CASE_MESSAGES = [
    ' {"kg":1.0005,\n"extra":{"kg":[1]},"product_code":"N001"} ',
    '{"product_code": "", "kg": -25e-4}',
    '{"product_code": "N\\u0030\\u00302", "kg": 9999999.9996}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, satisfying only the constraints the source systems guarantee."""
    rng = random.Random(seed)
    tables = {
        **_generate_catalog_tables(rng),
        **_generate_sales_tables(rng),
        **_generate_document_tables(rng),
        "kv_commands": generate_command_log(rng, 1500),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def generate_command_log(rng: random.Random, num_commands: int) -> list[tuple]:
    """Generate a log mixing all operations and key types, with duplicate rows and out-of-order timestamps."""
    choice = rng.choice
    ops_by_key_type = {
        "queue": ["RPUSH"] * 12 + ["LPOP"] * 11 + ["DEL"],
        "reservation": ["SET", "SET", "GET", "DEL"],
        "price": ["SET", "SET", "GET", "GET", "DEL"],
        "product": ["HSET"] * 12 + ["HGET", "HGET", "HGETALL", "DEL"],
    }
    field_values = {
        "price_per_kg": CACHED_PRICES[:3] * 3 + CACHED_PRICES,
        "kind": ["S", "R", "S", "R", "r", None],
        "product_name": [*PRODUCT_NAMES, None],
    }
    rows = []
    seq = -50
    clock = datetime(2026, 6, 9, 12)
    for _ in range(num_commands):
        seq += choice([1, 1, 2, 1000])
        clock += timedelta(seconds=choice([0, 0, 30, 30]))
        issued_at = clock - timedelta(seconds=choice([0] * 12 + [0.25, 600, 7200]))
        key_type = choice(["queue", *ops_by_key_type])
        op = choice(
            ops_by_key_type[choice([key_type] * 15 + list(ops_by_key_type))] * 5
            + ["set"]
        )
        key_parts = [choice(STORES[:1] * 2 + STORES[:2] + ["ST-NEW"])]
        if key_type != "queue":
            key_parts += choice(
                [[code] for code in CODES[:4]] * 4 + [["N001", "extra"], []]
            )
        field = choice(list(field_values) * 5 + ["", None])
        if op == "RPUSH":
            order_json = json.dumps(
                {
                    "purchase_id": seq,
                    "product_code": choice(CODES[:3]),
                    "kg": choice([1, 2.25]),
                }
            )
            payload = choice(
                [order_json] * 25 + MALFORMED_MESSAGES + EDGE_CASE_MESSAGES
            )
        else:
            payload = choice(
                field_values.get(field if op == "HSET" else None, CACHED_PRICES)
            )
        ttl = choice([None, 0, -30, 60, 300, 600, 3600])
        rows += [
            (seq, issued_at, ":".join([key_type, *key_parts]), op, field, payload, ttl)
        ] * choice([1] * 9 + [3])
    return rows


def _generate_catalog_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    districts = [
        (1, "Belmora"),
        (2, "Quintalba"),
        (1, "Belmora"),
        (3, ""),
        (4, "belmora"),
        (5, None),
    ]
    postal_codes = {
        n: choice(["0310", "0310" if n < 10 else None]) for n in range(3, 17)
    }
    streets = [
        (n, f'Via "{n % 12}", N', *districts[n % 6], code)
        for n, code in postal_codes.items()
    ]
    addresses = [(n, choice([6, 8, 7, 9]), n) for n in range(1, 12)]
    addresses += [
        (n, rng.randint(1, 18), choice([1, 5, 9500, 0, -3, None]))
        for n in range(12, 1300)
    ]
    opening_dates = [
        date(2006, 3, 14),
        date(2010, 1, 1),
        date(2025, 9, 1),
        date(2026, 6, 9),
        date(2009, 12, 31),
    ]
    stores = [
        (name, n, f"s{n}@x.example", "", opening_dates[n % 5])
        for n, name in enumerate(STORES[:8], 1)
    ]
    stores += [
        (STORES[8], 9, "shared@x.example", "1", date(2026, 6, 10)),
        (STORES[9], 9, "shared@x.example", None, date(2020, 1, 1)),
        *(
            (name, n, f"s{n}@x.example", "1", date(2015, 1, 1))
            for name, n in zip(STORES[10:], (10, 11, 99999))
        ),
    ]
    keys = [
        (store, code)
        for store in [*STORES[:7], *STORES[8:], "ST-UNKNOWN"]
        for code in CODES
    ]
    kinds = ["S", "R"] * 4 + ["r", "", None]
    products = [
        (*key, choice(PRODUCT_NAMES), choice(PRICES), choice(kinds))
        for key in keys
        if rng.random() < 0.85
    ]
    subtypes = [
        (*key, subtype, choice([1, 2, 3, 4, 5, 99, None]), choice(PRICES))
        for key in keys
        for subtype in choice(["S", "R", "R", "SR", "", "X", "SX"])
    ]
    recipes = [
        (
            filling_id,
            ingredient_id,
            choice(names),
            f"I{ingredient_id}",
            choice(QUANTITIES_KG[:-1]),
        )
        for filling_id, (size, names) in enumerate(
            [(1, "AA"), (3, "BB"), (6, "CD"), (7, "CD"), (9, "CD")], 1
        )
        for ingredient_id in rng.sample(range(1, 15), size)
    ]
    return {
        "streets": streets,
        "addresses": addresses,
        "stores": stores,
        "products": products,
        "product_subtypes": subtypes,
        "recipe_lines": recipes,
    }


def _generate_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    birth_dates = [date(1950, 1, 1), date(1988, 2, 29), date(2026, 6, 9), None] * 2 + [
        date(2026, 6, 10)
    ]
    customers = [
        (
            n,
            choice(STORE_REFERENCES) if n < 150 else STORES[0],
            choice([n + 20] * 9 + [rng.randint(1, 1400)]),
            choice(PERSON_NAMES),
            choice(PERSON_NAMES),
            choice(
                [f"{n:010d}"] * 12
                + [f"{rng.randint(1, 400):010d}", f" {n + 1:010d} ", "", " ", None]
            ),
            choice(
                [f"c{n}@x.example"] * 12
                + [f" C{rng.randint(1, 400)}@X.example", "", None]
            ),
            choice(["+00 1", "", None]),
            choice([*CODES, "N999", None, None]),
        )
        for n in range(-3, 1200)
    ]
    customers = [(*row[:6], choice(birth_dates), *row[6:]) for row in customers]
    store_by_customer = {row[0]: row[1] for row in customers}
    arrival_times = [
        datetime(2025, 7, 1),
        datetime(2026, 1, 1),
        datetime(2026, 4, 30),
        datetime(2026, 5, 1),
    ]
    purchases, lines = [], []
    for n in range(-2, 700):
        customer_id = choice([1, 1, None, 99999] + [rng.randint(-3, 170)] * 12)
        purchased_at = choice(
            [datetime(2025, 1, 1) + timedelta(hours=rng.randint(0, 13000))] * 30
            + BOUNDARY_TIMES
        )
        purchases += [(n, customer_id, purchased_at, choice(arrival_times))] * choice(
            [1] * 16 + [0, 2, 3]
        )
        for _ in range(choice([0, 1, 1, 2, 3, 4, 7])):
            store = choice(
                [store_by_customer.get(customer_id, STORES[0])] * 9
                + [choice(STORE_REFERENCES)]
            )
            line = (
                n,
                store,
                choice([*CODES, "N999", None]),
                choice(QUANTITIES_KG),
                choice(PRICES),
            )
            lines += [line] * choice([1] * 9 + [2])
    return {
        "store_customers": customers,
        "purchases": purchases,
        "purchase_lines": lines,
    }


def _generate_document_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    addresses = [
        None,
        {},
        {"street_name": "Via", "door_number": 4, "district_name": "Quintalba"},
    ]
    identity_numbers = ["0000000101", "0000000202", "", "9" * 21, None]
    customers = [
        (
            doc_id,
            choice([*STORE_REFERENCES, "S" * 21, None]),
            *choice(
                [
                    ("Tavelo", "Urquenal"),
                    ("Tavelo", None),
                    *[(choice(PERSON_NAMES), choice(PERSON_NAMES))] * 9,
                ]
            ),
            choice(identity_numbers + [f"{rng.randint(1, 300):010d}"] * 6),
            choice(["a@x.example", "\U0001f35d" * 150, "e" * 151, None]),
            choice(["1", "1" * 31, None]),
            choice(BIRTH_DATE_STRINGS),
            choice(addresses),
            choice([*DOC_CODES, "Z" * 21]),
        )
        for doc_id in rng.sample(range(-5, 900), 250)
    ]
    ingredient_pool = [
        {"ingredient_name": "Pimarel", "quantity_kg": 0.05},
        {"ingredient_name": "Sal"},
        {},
        None,
    ]

    def generate_filling() -> dict | None:
        ingredients = choice(
            [
                None,
                [],
                rng.choices(ingredient_pool, k=3),
                rng.choices(ingredient_pool, k=8),
            ]
        )
        name = choice(["Brasalino", "brasalino", "Hortelán", "Hortelán", "", None])
        return choice([None, *[{"filling_name": name, "ingredients": ingredients}] * 5])

    products = [
        (
            doc_id,
            choice([*STORES, None]),
            choice(DOC_CODES),
            choice([*PRODUCT_NAMES, None]),
            choice([*DOC_PRICES, float("nan"), float("inf"), float("-inf")]),
            choice(["S", "R", "R", "r", "RR", None]),
            generate_filling(),
        )
        for doc_id in rng.sample(range(-5, 900), 300)
    ]
    return {"customer_docs": customers, "product_docs": products}
