"""Generate a small synthetic dataset of edge cases.

Low-cardinality values produce many ties and duplicates. The data includes boundary values, deliberately malformed
text, and one hot key each for vehicle, dealer, ad and VIN.
"""

import json
import random
from datetime import date, timedelta

from forecourt.schemas import (
    EU_AD_FIELDS,
    EXPORT_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_LISTING_SCHEMA,
    REVIEW_SCHEMA,
    US_AD_FIELDS,
)
from tests.builders import START, csv_line, make_valid_vin, write_parquet

RAW_SCHEMA = f"{RAW_LISTING_SCHEMA}, color string, vf_FuelType string"
BRANDS = ["Acme"] * 8 + ["Zëta"] * 3 + ["ACME", "Acme ", "Ｚ", "𝐙", "", None]
MODELS = ["Corolla"] * 8 + [
    "Cor",
    "Cor 3",
    "C",
    "Éclat",
    'Vega, 17" Sport',
    "two\nlines",
    "corolla",
    " ",
    None,
]
MALFORMED_VALUES = [None, "", " ", "n/a", "NaN", "$9,500", "12d", "0x10", "١٢"]


def _random_raw_listing(rng):
    def perturb(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    def perturb_date(value):
        return perturb(
            str(value),
            [
                f"{value}T23:40:05-0600",
                f" {value} ",
                "2019-02-30",
                "2019-5-4",
                "1970-01-01",
                *MALFORMED_VALUES,
            ],
        )

    def random_price():
        return perturb(
            str(rng.randrange(8, 20) * 1000),
            [
                "0",
                "-1",
                "0.25",
                "499999",
                "500000",
                "1.0E7",
                " 9e3 ",
                *MALFORMED_VALUES,
            ],
        )

    period_start = rng.choice(
        [date(2018, 5, 20), date(2019, 6, 10), date(2019, 12, 20), date(2020, 6, 20)]
    )
    first_seen = period_start + timedelta(days=rng.randrange(40))
    return {
        "vin": (
            "hot"
            if rng.random() < 1 / 3
            else perturb(f"v{rng.randrange(300)}", [None, "", "V1", "ü"])
        ),
        "firstSeen": perturb_date(first_seen),
        "lastSeen": perturb_date(
            first_seen
            + timedelta(days=rng.choice([-2, 0, 0, 1, 1, 3, 15, 30, 31, 400]))
        ),
        "msrp": random_price(),
        "askPrice": random_price(),
        "mileage": perturb(
            str(rng.randrange(0, 24) * 2500), ["-5", "0.0", "2500.5", *MALFORMED_VALUES]
        ),
        "isNew": perturb(
            rng.choice(["False", "False", "False", "True"]),
            ["1", "N", " YES ", "t", "certified", *MALFORMED_VALUES],
        ),
        "brandName": rng.choice(BRANDS),
        "modelName": rng.choice(MODELS),
        "vf_ModelYear": perturb(
            rng.choice(["2016", str(rng.randrange(2010, 2022))]),
            ["2016.9", "3e9", "-1", *MALFORMED_VALUES],
        ),
        "vf_Seats": perturb(rng.choice(["2", "5.0", "7"]), MALFORMED_VALUES),
        "dealerId": (
            "7"
            if rng.random() < 1 / 3
            else perturb(str(int(rng.paretovariate(0.6))), [None, "", "07"])
        ),
        "color": rng.choice(["Red", "Gray", None]),
        "vf_FuelType": rng.choice(["Gasoline", "Diesel"]),
    }


def _random_us_ad(rng):
    def perturb(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    vin = make_valid_vin(
        rng.choice([1, rng.randrange(400), rng.randrange(400)]), rng.choice("GGGGH0")
    )
    coords = rng.choice(
        [
            (35.0, -120.0),
            (35.0, -120.0),
            (0.0, 179.6),
            (0.0, -180.0),
            (89.4, rng.uniform(-180, 179)),
        ]
    )
    return {
        **dict.fromkeys(US_AD_FIELDS, ""),
        "id": (
            "5"
            if rng.random() < 1 / 3
            else perturb(
                str(rng.randrange(300)), ["", "x", "-3", " 8 ", "7.0", "9" * 20]
            )
        ),
        "region": rng.choice(["ash", "ash", "Ash", "oak", ""]),
        "price": perturb(
            str(rng.randrange(1, 16) * 1000),
            ["0", "500000", "1e3", " 250.5", "", "NaN"],
        ),
        "year": perturb(rng.choice(["2016", "2017"]), ["2016.0", "1979", "", "'09"]),
        "manufacturer": perturb("acme", ["Acme", " zëta", "ZËTA", ""]),
        "model": rng.choice(
            [
                "corolla",
                "Corolla LE",
                "corola, loaded",
                "cor 3 sport",
                "co",
                "eclat",
                ",x",
                "zzzzzz",
                "",
            ]
        ),
        "condition": rng.choice(
            ["excellent", "excellent", "Excellent", "good", " fair", ""]
        ),
        "fuel": "gas",
        "odometer": perturb(
            str(rng.randrange(0, 60) * 1000), ["", "45k", "-1", "10.5"]
        ),
        "VIN": perturb(
            vin,
            [
                "",
                vin.lower(),
                vin[:-1],
                f" {vin}",
                vin.replace("A", "O"),
                "0" * 17,
                f"9{vin[1:]}",
            ],
        ),
        "paint_color": rng.choice(["red", "grey", ""]),
        "image_url": perturb(f"https://img.example/{rng.randrange(500)}.jpg", [""]),
        "description": rng.choice(
            ["plain", ' a, "b"\\\n\tc 🚗 ', "#not a comment", 'ends in "', ""]
        ),
        "state": perturb(
            rng.choice(["ca", "ca", f"s{rng.randrange(14)}"]),
            ["CA", " ca", " ", "", 'a,"b"'],
        ),
        "lat": perturb(str(coords[0] + rng.randrange(4) * 0.2), ["", "91"]),
        "long": perturb(str(coords[1] + rng.randrange(3) * 0.2), ["", "181"]),
        "posting_date": perturb(
            f"2021-04-0{rng.randrange(1, 4)}T23:31:18-0500",
            ["", "2021-02-30", "2021-04-01"],
        ),
    }


def _random_eu_ad(rng):
    return {
        **dict.fromkeys(EU_AD_FIELDS, ""),
        "maker": rng.choice(["acme", " Acme", "zëta", "other", ""]),
        "mileage": rng.choice(
            ["0", "80000", "120000.9", "150 000", "3000000000", "None", ""]
        ),
        "manufacture_year": rng.choice(["2016", "2016.0", "2011", ""]),
        "price_eur": rng.choice(["4500.25", "4500,00", "900", "0", ""]),
    }


def _generate_messages(rng, make_ad, count):
    sent_at = START + timedelta(hours=23, minutes=20)
    offset = -5
    rows = []
    for _ in range(count):
        offset += rng.choice([1, 1, 1, 1000, 2**21, 2**43])
        if rows and rng.random() < 0.1:
            rows.append((offset, *rng.choice(rows)[1:]))
            continue
        sent_at += timedelta(
            seconds=rng.choice([0] * 30 + [0.25] * 8 + [30, 30, 60, 600])
        )
        ad = make_ad(rng)
        key = rng.choice([next(iter(ad.values())).encode()] * 9 + [None])
        text = json.dumps(ad, ensure_ascii=rng.random() < 0.5)
        malformed = [
            None,
            "",
            "null",
            "{}",
            text[:40],
            f"[{text}]",
            f"{text} x",
            text * 2,
            text.replace('"', "'"),
        ]
        edge_cases = [
            '{"id":5,"price":1200,"year":2016,"state":null,"extra":{"a":[1]}}',
            f" {text}\n",
        ]
        text = rng.choice(malformed + edge_cases) if rng.random() < 0.1 else text
        lateness = timedelta(seconds=rng.choice([0] * 12 + [60, 60.5, 3600]))
        rows.append(
            (offset, key, None if text is None else text.encode(), sent_at - lateness)
        )
    rng.shuffle(rows)
    return rows


def _generate_export_lines(rng, make_ad, fields, count):
    rows = []
    for i in range(count):
        line = csv_line(make_ad(rng).values())
        bad_lines = [
            "",
            ",".join(fields),
            f"{line},surplus",
            f'{line}"',
            line[: rng.randrange(len(line))],
            f'"x"y{line}',
        ]
        rows.append(
            (
                i * 3,
                f"part-{i // 50}.csv",
                rng.choice(bad_lines) if rng.random() < 0.3 else line,
            )
        )
    return rows


def write_edge_case_dataset(data_dir, size=1, seed=0):
    """Write all tables as Parquet. The tables are empty if ``size`` is 0."""
    rng = random.Random(seed)
    births = [
        (" 2018", "10.0"),
        ("2019", "82,000"),
        ("2020", "7"),
        ("2020", "8"),
        ("2020", "8"),
        (None, "1"),
        ("x", None),
    ]
    verdicts = ["genuine", "fraud", "unsure", None]
    tables = {
        "dealer_listings": (
            RAW_SCHEMA,
            [_random_raw_listing(rng) for _ in range(1500 * size)],
        ),
        "listing_updates": (
            RAW_SCHEMA,
            [_random_raw_listing(rng) for _ in range(300 * size)],
        ),
        "yearly_births": ("Year string, NumOfChildren string", births * size),
        "us_ad_messages": (
            MESSAGE_SCHEMA,
            _generate_messages(rng, _random_us_ad, 900 * size),
        ),
        "eu_ad_messages": (
            MESSAGE_SCHEMA,
            _generate_messages(rng, _random_eu_ad, 200 * size),
        ),
        "us_ad_lines": (
            EXPORT_LINE_SCHEMA,
            _generate_export_lines(rng, _random_us_ad, US_AD_FIELDS, 300 * size),
        ),
        "eu_ad_lines": (
            EXPORT_LINE_SCHEMA,
            _generate_export_lines(rng, _random_eu_ad, EU_AD_FIELDS, 100 * size),
        ),
        "us_trade_messages": (
            MESSAGE_SCHEMA,
            _generate_messages(rng, _random_us_ad, 200 * size),
        ),
        "us_ad_reviews": (
            REVIEW_SCHEMA,
            [
                (n, rng.choice([None, n % 90]), rng.choice(verdicts))
                for n in range(300 * size)
            ],
        ),
    }
    tables["listing_updates"][1].extend(tables["dealer_listings"][1][:100])
    for name, (schema, rows) in tables.items():
        write_parquet(f"{data_dir}/{name}.parquet", schema, rows)
    return str(data_dir)
