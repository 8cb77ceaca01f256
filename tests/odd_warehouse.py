"""A small synthetic test warehouse covering every kind of edge-case row that the table schemas allow."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.helpers import ITEMS, make_arrow_table

VALID_LINES = {
    "1\t2": (1, 2),
    "1\t2\r": (1, 2),
    "1\t-3\r": (1, -3),
    "007\t0000000000000000000000002": (7, 2),
    "-0\t-9223372036854775808": (0, -(2**63)),
}

# Synthetic lines that are deliberately malformed.
MALFORMED_LINES = [
    *("\r\r", "1\t2\r\r", "1\r2\t3", "1\t2\u0085", "1\t2 "),
    *("1", "1,2", "1\t2\t3", "\t", "\t2", "1\t", "1\t\r"),
    *(
        "+1\t2",
        "1\t 2",
        '1\t"2"',
        "1\t2.0",
        "1\t１２",
        "1\t-",
        "basket_id\titem_id",
        "1\t9223372036854775808",
    ),
]
ORDER_LINES = [*VALID_LINES, "", "\r", *MALFORMED_LINES]

PRODUCT_NAMES = [
    " pad ",
    'a "b"',
    "a,b",
    "two\nlines",
    "back\\slash",
    "Käse 🧀",
    "",
    None,
    "same",
    "same",
    "cr\r\nlf",
]
BRANDS = [
    "Brand#1",
    "Brand#01",
    "Brand#22",
    "Brand#3",
    "brand#4",
    "Brand#5 ",
    "Brand#6\n",
    "Brand#1234567890",
    None,
]

# Two trees, an orphaned subtree, a cycle with a child attached, and a self-referencing category.
CATEGORY_PARENTS = {
    1: None,
    2: 1,
    3: 2,
    4: 3,
    10: None,
    11: 10,
    20: 99,
    21: 20,
    30: 31,
    31: 30,
    32: 31,
    40: 40,
}
ITEM_CATEGORIES = dict(zip(ITEMS, [4, 11, 2, 21, 32, 30, None, 77, 40, 1, 4]))

# The first timestamp falls in the Central European daylight saving gap; the others are boundary values.
TIMES = [
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 4, 1),
    datetime(2025, 4, 5, 12),
    datetime(2025, 5, 1),
    datetime(2025, 5, 31, 23, 30),
    datetime(2025, 6, 1),
    datetime(2025, 6, 2, 18),
]
DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 0, 0, 0.5, 1, 24, 25, 48, 49, 700)
]

# Wide itemsets that are duplicated, are subsets of one another, or fall one item or one occurrence short of a threshold.
STANDING_ORDERS = (
    [range(-5, 15)] * 3
    + [range(-5, 16), range(19), range(1100)] * 2
    + [range(-5, 17), range(1)]
)


def make_edge_case_tables(seed=5):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    scans, receipts = [], []
    for basket_id in range(-20, 240):
        event_time = rng.choice(TIMES)
        items = {
            item
            for rank, item in enumerate(ITEMS[:-2])
            if rng.random() < 1.6 / (rank + 2.5)
        }
        if 10 in items:
            items.discard(-8)
        is_seasonal = event_time == TIMES[-1] and rng.random() < 0.8
        items.update(ITEMS[-2:] if is_seasonal else ())
        for item in items:
            scanned_at = datetime(2000, 1, 1) if rng.random() < 0.02 else event_time
            values = [
                basket_id,
                item,
                1,
                rng.choice([-50, 0, 120, 120, 990]),
                scanned_at,
            ]
            scans.append((*map(maybe_null, values), event_time + rng.choice(DELAYS)))
        if rng.random() < 0.95:
            channel = rng.choice(["till", " Till ", "WEB", "web\t", ""])
            values = [
                rng.choice([1, rng.randrange(24)]),
                rng.choice([1, 1, 2, -3]),
                channel,
                event_time,
            ]
            is_returned = maybe_null(is_seasonal or rng.random() < 0.1)
            receipts.append(
                (
                    basket_id,
                    *map(maybe_null, values),
                    event_time + rng.choice(DELAYS),
                    is_returned,
                )
            )
    receipts.append((5000, 1, 1, "till", TIMES[0], TIMES[0], True))

    edit_types = ["add"] * 6 + ["remove"] * 8 + ["cancel", "ADD", "note", None]
    edits = [
        (
            edit_id,
            rng.randrange(215, 250),
            maybe_null(rng.choice([*ITEMS[:4], 555])),
            rng.choice(edit_types),
            rng.choice(TIMES[:3]),
            rng.choice(TIMES),
        )
        for edit_id in range(150)
    ]
    bundles = [
        (bundle_id, rng.choice([*ITEMS, 555, None]))
        for bundle_id in range(40)
        for _ in range(1 + bundle_id % 6)
    ]
    event_types = [
        "click",
        "error",
        "purchase",
        "signup",
        "view",
        "View",
        " click",
        None,
    ]
    return {
        "basket_items": scans + scans[::9],
        "standing_order_items": [
            *(
                (n, item)
                for n, items in enumerate(STANDING_ORDERS)
                for item in [*items, items[0], None]
            ),
            (None, 2),
            (99, None),
        ],
        "receipts": receipts + receipts[::7],
        "basket_edits": edits + edits[::5],
        "products": [
            (item, name, ITEM_CATEGORIES[item], price)
            for item, name, price in zip(
                ITEMS,
                PRODUCT_NAMES,
                [250, 250, 1750, 100, 0, None, 300, 2000, -5, 400, 2001],
            )
        ],
        "product_categories": [
            (category, parent, None) for category, parent in CATEGORY_PARENTS.items()
        ],
        "bundle_items": [
            *bundles,
            (100, None),
            (101, 2),
            (101, 10),
            (102, 10),
            (102, 2),
        ],
        "order_file_lines": [
            *(
                ("odd name+1%.tsv", line_number, text)
                for line_number, text in enumerate(ORDER_LINES, 1)
            ),
            *(
                ("clean.tsv", line_number, f"{line_number % 7}\t{line_number % 5}")
                for line_number in range(1, 30)
            ),
            ("blank.tsv", 1, ""),
        ],
        "lineitem": [
            (rng.randrange(60), maybe_null(rng.randrange(11))) for _ in range(240)
        ],
        "part": list(enumerate(BRANDS)),
        "events": [
            (
                maybe_null(rng.randrange(8)),
                maybe_null(rng.choice(TIMES)),
                rng.choice(event_types),
            )
            for _ in range(300)
        ],
    }


def write_warehouse(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
