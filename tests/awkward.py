"""Small source tables of edge cases: nulls, ties, duplicates, dirty strings and skewed keys.

All names, addresses and malformed payloads are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.tables import at

# Treat any overrepresented key as hot, and use a time zone with a DST transition in the data.
EDGE_CASE_SETTINGS = {
    "spark.tallyard.hotKeyRows": "1",
    "spark.sql.session.timeZone": "America/New_York",
}

_PLACES = [
    ("Chicago", "IL", -87.63, 41.88),
    ("Gary", "IN", -87.35, 41.59),
    ("Concord", "KY", -83.49, 38.69),
    ("Georgetown", "KY", -84.56, 38.21),
    ("Oakland", "CA", -122.27, 37.80),
    ("Pleasant Hill", "CA", -122.06, 37.95),
    ("Concord", "CA", -122.03, 37.98),
    ("Arlington", "TX", -97.11, 32.74),
    ("Zéla", "TX", -97.0, 32.75),
    ("Dawn", "AK", 179.95, 52.0),
    ("Dusk", "AK", -179.95, 52.0),
    ("Pole", "AK", 0.0, 90.0),
    ("Ox", "KS", -101.0, 39.0),
    ("Middle", "KS", -100.0, 39.0),
    ("Twin", "KS", -100.0, 39.0),
    ("Ax", "KS", -99.0, 39.0),
]
_TAGS = [
    "vegan",
    " Vegan",
    "quick",
    "Spicy ",
    "éclair",
    "fig",
    "low salt",
    "a,b",
    "rare",
    "",
    None,
]
_RECIPE_IDS = [f"r{number}" for number in range(40)] + ["7", ""]
_QUERIES = ["fig", " FIG ", 'a "b"\\', "é  e", "", " ", None, 12, 1.5]
_OTHER_FIELDS = [{}, {"cause": {"event": "search"}}, {"items": [], "retry": True}]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"search"',
    '[{"event":"search"}]',
    '{"event":"view_recipe","recipe_id":"r1"',
    '{"event":"view_recipe","recipe_id":"r1"} and more',
    '{"event":"search"}]',
    '{"event":"search"},{"event":"search"}',
    "{'event':'search'}",
    "{}",
    '{"Event":"search","":1}',
    '{"event":5,"recipe_id":{"a":[1,true]}}',
    '{"\\u0065vent":"view\\u005frecipe","recipe\\u005fid":"r2"}',
]
_PRICES = [
    9.0,
    80.0,
    80.0,
    700.0,
    1000.0,
    1.005,
    0.0,
    -12.5,
    1234567.891,
    1e10,
    math.nan,
    math.inf,
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value: object, null_rate: float = 0.08) -> object:
        return None if self.random() < null_rate else value

    def flag(self, true_rate: float) -> bool | None:
        return self.maybe(self.random() < true_rate)

    def key(self, max_key: int) -> int:
        """Return a skewed key: about a third are 1, and some are orphans above ``max_key``."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_key + 3)

    def untidy(self, text: str) -> str:
        return self.choice([text, text, text.upper(), f" {text.lower()}  "])

    def moment(self, start: str, days: int) -> datetime:
        """Return a timestamp from a coarse grid, so that ties and boundary values are common."""
        return at(start) + timedelta(
            days=self.randrange(days),
            minutes=self.choice([0, 0, 1, 30, 60, 150, 360, 1410, 1425]),
            microseconds=self.choice([0, 0, 0, 1, 900_000]),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return self.sample(
            rows + self.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    return (
        _generate_shop_tables(rng)
        | _generate_menu_tables(rng)
        | _generate_click_tables(rng)
        | _generate_service_tables(rng)
        | _generate_order_tables(rng)
    )


def _generate_shop_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    city_chain = [
        (f"Stop {n}", "NE", -99 + 0.2 * n + (n > 12), 41.0 + 0.01 * n * n)
        for n in range(20)
    ]
    places = _PLACES + city_chain
    invalid_points = [None, (-90.0, None), (math.nan, 40.0), (-90.0, math.inf)]
    cities = [(city, state, (lon, lat)) for city, state, lon, lat in places]
    cities += [
        (
            city,
            state,
            rng.choice([*invalid_points, (lon, lat), (lon + rng.random(), lat - 1)]),
        )
        for city, state, lon, lat in rng.choices(places[:9], k=14)
    ]
    cities += [
        ("Ashland", "KY", None),
        (None, "KY", (-83.0, 38.0)),
        ("Lost", None, (-83.0, 38.0)),
    ]
    rng.shuffle(cities)
    misspelt = [("Chicgo", "IL"), ("\tGary", "IN"), ("Zela", "TX"), ("x", "KS")]
    unmatched = [*misspelt, ("", "KS"), ("Ox", "")]

    def random_city_state() -> tuple:
        city, state, *_ = (
            places[0] if rng.random() < 0.25 else rng.choice(cities + unmatched)
        )
        return tuple(
            rng.maybe(part and rng.untidy(part), 0.03) for part in (city, state)
        )

    def random_name() -> str | None:
        return rng.maybe(rng.choice(["Al", "al", " Bo", "Éa", "ミレ", "😀", ""]))

    def random_contact(pattern: str) -> str | None:
        return rng.maybe(
            rng.untidy(rng.choice(["", *[pattern.format(rng.randrange(90))] * 9]))
        )

    def random_update_time() -> datetime | None:
        return rng.maybe(rng.moment("2024-03-09", 2), 0.2)

    return {
        "us_cities": [
            (city_id, city and rng.untidy(city), state and rng.untidy(state), point)
            for city_id, (city, state, point) in enumerate(cities, 1)
        ],
        "supplier_info": [
            *[(n, random_name(), *random_city_state()) for n in range(1, 15)],
            (15, "M", "Middle", "KS"),
        ],
        "customer_data": [
            (n, random_name(), random_name(), random_contact("m{}@mail.test"))
            for n in range(1, 121)
        ],
        "customer_address": [
            (
                n,
                rng.maybe(rng.key(120)),
                random_contact('{} "Elm"\nSt'),
                *random_city_state(),
                random_update_time(),
            )
            for n in range(1, 301)
        ],
    }


def _generate_menu_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    raw_tags = [tag for tag in _TAGS if tag != "rare"]
    raw_tags += ['"quick"', ' "fig" ', "spicy", "solo", " "]
    recipe_names = [
        "Fig pie",
        "fig pie",
        "Quick vegan stew",
        "Éclair",
        " Spicy dal",
        "",
        None,
    ]
    survey_responses = [
        (rng.maybe(rng.key(120)), rng.maybe(rng.key(len(_TAGS))), rng.flag(0.8))
        for _ in range(800)
    ]
    return {
        "recipe_tags": list(enumerate(_TAGS, 1)),
        "customer_survey": rng.with_copies(survey_responses),
        "recipe": [
            (
                recipe_id,
                rng.choice(recipe_names),
                rng.maybe(rng.choices(raw_tags, k=rng.randrange(9))),
            )
            for recipe_id in _RECIPE_IDS
        ],
    }


def _generate_click_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def random_payload_fields() -> dict:
        event_types = [
            "search",
            "search",
            "view_recipe",
            "view_recipe",
            "view_recipe",
            "add_to_cart",
        ]
        fields = {
            "event": rng.choice([*event_types, "checkout", "Search", "page_view", None])
        }
        if rng.random() < 0.8:
            fields["recipe_id"] = rng.choice(
                [*_RECIPE_IDS[-20:], *["r1"] * 5, 7, "unknown", None]
            )
        if rng.random() < 0.7:
            fields["query"] = rng.choice(_QUERIES)
        return fields | rng.choice(_OTHER_FIELDS)

    ingestion_lags = [
        0,
        0,
        5,
        5,
        60,
        3600,
        3600.000001,
        86400,
        86400.000001,
        900_000,
        -20,
        -400_000,
    ]
    raw_events = []
    for index in range(900):
        fields, session_id, user_id = (
            random_payload_fields(),
            rng.key(25),
            rng.maybe(rng.key(60)),
        )
        event_time = rng.moment(
            rng.choice(["2024-03-09", "2024-05-31", "2024-06-15"]), 3
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            indent = rng.choice([None, 1])
            payload = json.dumps(fields, indent=indent, ensure_ascii=index % 2 == 0)
            raw_events.append(
                (
                    index // 2,
                    rng.maybe(f"s{session_id}" if session_id != 2 else ""),
                    user_id,
                    rng.maybe(event_time, 0.03),
                    rng.choice(_MALFORMED_PAYLOADS) if rng.random() < 0.12 else payload,
                    event_time + timedelta(seconds=rng.choice(ingestion_lags)),
                )
            )
    return {"website_activity": rng.with_copies(raw_events)}


def _generate_service_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def random_timestamp(null_rate: float = 0.08) -> datetime | None:
        start, days = rng.choice(
            [("2023-12-20", 210), ("2024-03-29", 9), ("2024-06-27", 6)]
        )
        return rng.maybe(rng.moment(start, days), null_rate)

    def random_event() -> tuple:
        event_time = random_timestamp()
        event_name = rng.maybe(rng.choice(["sign_in", "run_query"]))
        return (
            rng.maybe(rng.key(90)),
            event_time and event_time.date(),
            random_timestamp(),
            event_name,
        )

    def random_billing_record(record_id: int) -> tuple:
        entity_type = rng.choice([*["Database"] * 7, "database", "Organization", None])
        plan = rng.choice(["free", "free", "team", "Team", None])
        return (
            record_id,
            rng.maybe(rng.key(70)),
            entity_type,
            plan,
            random_timestamp(),
            rng.moment("2024-05-25", 40),
        )

    users = [
        (
            n,
            random_timestamp(),
            random_timestamp(0.3),
            random_timestamp(0.7),
            rng.flag(0.1),
            rng.maybe("ad", 0.5),
        )
        for n in range(1, 91)
    ]
    states = ["ready", "ready", "Ready", "ready ", "sleeping", None]
    return {
        "app_user": rng.with_copies(users),
        "event_rollup_table": rng.with_copies([random_event() for _ in range(700)]),
        "hosted_databases": [
            (
                n,
                rng.maybe(rng.key(90)),
                rng.choice(states),
                random_timestamp(),
                random_timestamp(0.6),
            )
            for n in range(1, 81)
        ],
        "billing": rng.with_copies(
            [random_billing_record(record_id) for record_id in range(350)]
        ),
    }


def _generate_order_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def random_price() -> float | None:
        return rng.maybe(rng.choice(_PRICES))

    priorities = ["1-URGENT", "1-URGENT", " 1-urgent "]
    priorities += ["1-1-URGENT", '2-"HIGH",\r\n\\x', "1-", " ", ""]
    segments = [
        "AUTOMOBILE",
        " Automobile ",
        "automobile",
        "\tAUTOMOBILE",
        "MACHINERY",
        None,
    ]
    return {
        "customer": [(n, rng.choice(segments)) for n in range(1, 61)],
        "orders": [
            (
                n * 997,
                rng.maybe(rng.key(60)),
                random_price(),
                rng.maybe(rng.moment(rng.choice(["1996-12-30", "1997-03-30"]), 4)),
                rng.maybe(rng.choice(priorities)),
            )
            for n in range(1, 401)
        ],
        "lineitem": rng.with_copies(
            [
                (
                    rng.key(400) * 997,
                    rng.maybe(rng.key(4)),
                    rng.maybe(rng.key(2) / 2),
                    random_price(),
                )
                for _ in range(600)
            ]
        ),
    }
