"""Synthetic marketplace data with a high rate of data quality issues."""

import random

from tallyhouse.schemas import MANIFEST, SOURCE_TABLES
from tests.support import (
    make_timestamp,
    make_customer,
    make_order_item,
    make_order,
    make_geolocation,
    make_product,
    review,
    make_translation,
)

# Synthetic review comments that exercise quoting and whitespace handling.
COMMENTS = [
    None,
    "",
    " \t\r\n",
    "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}padded\N{EM SPACE}\x85",
    'says "fine", then\r\nmore\\',
    '"',
    "two\n\nlines\r",
    "NULL",
    "The parcel was late \N{PACKAGE}",
]


def generate_messy_tables(seed, orders=400):
    """Generate rows for ``write_tables`` with ties, nulls, duplicates, orphans and skewed customer, seller and order keys."""
    rng = random.Random(seed)

    def maybe_null(value, null_probability=0.12):
        return None if rng.random() < null_probability else value

    def skewed_key(prefix, cardinality):
        return f"{prefix}{0 if rng.random() < 0.33 else rng.randrange(cardinality)}"

    def random_timestamp(days):
        return make_timestamp(
            rng.randrange(days),
            hours=rng.choice([0, 0, 1, 12, 23]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def random_order(number, **extra_columns):
        purchased_at = random_timestamp(3 if number % 3 else 120)
        return make_order(
            f"o{number}",
            purchased_at,
            delivered=maybe_null(
                purchased_at + (random_timestamp(20) - make_timestamp(2))
            ),
            estimate=maybe_null(
                purchased_at + (random_timestamp(15) - make_timestamp())
            ),
            status=rng.choice(
                ["delivered"] * 9 + ["canceled", "shipped", "Delivered", "delivered "]
            ),
            order_approved_at=maybe_null(random_timestamp(5)),
            order_delivered_carrier_date=maybe_null(random_timestamp(8)),
            **extra_columns,
        )

    def random_order_id():
        return skewed_key("o", orders + 20)

    order_rows = [random_order(number) for number in range(orders)]
    update_keys = {
        (int(skewed_key("", 30)) * 15, rng.randrange(40)) for _ in range(150)
    }
    states = ["AA", "BB", "aa"]
    answer_times = [make_timestamp(days) for days in (0, 1, 60, 61, 90)]
    categories = [
        "toys",
        "Toys",
        "toys ",
        "tools",
        "games",
        "uncategorized",
        "\N{GRINNING FACE}",
        "￮",
        "",
    ]
    return {
        "orders": order_rows,
        "customers": [
            make_customer(
                f"o{number}",
                skewed_key("u", orders // 3),
                maybe_null(rng.choice(states)),
                maybe_null(rng.randrange(25)),
            )
            for number in range(orders + 10)
            if number % 17
        ],
        "order_items": add_duplicates(
            [
                make_order_item(
                    random_order_id(),
                    position,
                    skewed_key("p", 45),
                    skewed_key("s", 50),
                    rng.choice([0.0, 0.1, 0.2, 0.3, 19.99, 1e7]),
                    freight_value=maybe_null(rng.choice([0.0, 0.07])),
                    shipping_limit_date=maybe_null(random_timestamp(9)),
                )
                for position in range(orders * 3)
            ]
        ),
        "order_payments": add_duplicates(
            [
                {
                    "order_id": random_order_id(),
                    "payment_sequential": position,
                    "payment_type": maybe_null("voucher"),
                    "payment_installments": maybe_null(0),
                    "payment_value": rng.choice([0.0, 0.1, 20.06]),
                }
                for position in range(orders)
            ]
        ),
        "order_reviews": add_duplicates(
            [
                {
                    **review(
                        order_id,
                        rng.randrange(7),
                        review_id,
                        rng.choice(answer_times),
                        rng.choice(COMMENTS),
                    ),
                    "review_comment_title": rng.choice(COMMENTS),
                    "review_creation_date": maybe_null(random_timestamp(90)),
                }
                for order_id, review_id in sorted(
                    {
                        (random_order_id(), skewed_key("r", orders))
                        for _ in range(orders * 2)
                    }
                )
            ]
        ),
        "products": [
            make_product(f"p{number}", maybe_null(rng.choice(categories)))
            | {
                name: maybe_null(rng.randrange(4), 0.3)
                for name in list(SOURCE_TABLES["products"])[2:]
            }
            for number in range(40)
        ],
        "sellers": [
            {
                "seller_id": f"s{number}",
                "seller_zip_code_prefix": maybe_null(rng.randrange(25)),
                "seller_state": maybe_null("AA"),
            }
            for number in range(45)
        ],
        "geolocation": add_duplicates(
            [make_geolocation(99, None, None)]
            + [
                make_geolocation(
                    int(skewed_key("", 20)),
                    maybe_null(rng.choice([0.0, 0.0001, rng.uniform(-30, 5)])),
                    maybe_null(rng.choice([0.0, -50.0, rng.uniform(-60, -35)])),
                    maybe_null(rng.choice(["Ana", "ana", "ana ", ""])),
                    maybe_null(rng.choice(["AA", "BB"]), 0.6),
                )
                for _ in range(200)
            ]
        ),
        "category_translation": [
            make_translation("toys", "play"),
            make_translation("games", "play"),
            make_translation("unused", "tools"),
        ],
        "order_updates": add_duplicates(
            [
                random_order(number, extracted_at=make_timestamp(300 + day))
                for number, day in sorted(update_keys)
            ]
            + [{**order_rows[1], "extracted_at": make_timestamp(300)}]
        ),
        "landing_files": [
            {
                "file_id": delivery_id * 100 + index,
                "delivery_id": delivery_id,
                "file_name": name,
                "landed_at": random_timestamp(5),
                "content": "" if rng.random() < 0.05 else "a,b\n1,2\n",
            }
            for delivery_id in range(30)
            for index, name in enumerate(
                [*MANIFEST, "Orders.csv", "ORDERS.CSV", "notes.txt"]
            )
            if rng.random() < (0.95 if name in MANIFEST and delivery_id else 0.2)
            or (not delivery_id and name == "notes.txt")
        ],
    }
