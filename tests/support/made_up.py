"""Small input tables covering edge cases. All listings and corrupted text are synthetic test data."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from math import inf, nan

from nightrate.columns import FEATURES, MODEL_COLUMNS, NUMERIC_COLUMNS

SNAPSHOTS = (date(2025, 1, 9), date(2025, 4, 9), date(2025, 7, 9))
MIDNIGHT = datetime(2025, 7, 9, tzinfo=UTC)
HEADER = ("listing_id", *MODEL_COLUMNS)

EDGE_CASE_CELLS = (
    *(
        None,
        "",
        " ",
        "NA",
        "NaN",
        " nan\t",
        "-NaN",
        "inf",
        "-Infinity",
        "two",
        "1,125",
        "２",
        ".",
        "-",
    ),
    *(
        " 3 ",
        "+2",
        "-1",
        "0",
        "-0",
        "4.",
        ".5",
        "1e1",
        "1e",
        "3+",
        "5\n",
        "5\x01",
        "t",
        "1.2.3%",
        "1,000%",
        "90 %",
    ),
    *(
        "$0.00",
        "$900,000,000.00",
        "US$90",
        "-$45.00",
        "$85.00 per night",
        "1bath",
        "1,5 baths",
        "Shared HALF-bath",
    ),
)
MARKETS = ("harbour", "harbour", "harbour", "Harbour", "höhe", "", None)


def listing(listing_id: int, rng: random.Random | None = None, **cells) -> dict:
    """Return a staged record that passes cleaning unless the overrides in `cells` make it invalid."""
    rng = rng or random.Random(listing_id)
    numbers = {name: rng.randint(1, 9) for name in NUMERIC_COLUMNS}
    price = (
        40
        + 90 * numbers["accommodates"]
        + 8 * numbers["bedrooms"] * numbers["beds"]
        + rng.uniform(0, 150)
    )
    return {
        **{name: str(number) for name, number in numbers.items()},
        "listing_id": listing_id,
        "snapshot_date": SNAPSHOTS[0],
        "market": rng.choice(MARKETS),
        "title": rng.choice(
            ['The "loft", by the\nriver', "back\\slash", "nan", "", None]
        ),
        "neighbourhood": rng.choice([None, "", *(f"quarter {n}" for n in range(60))]),
        "property_type": rng.choice(
            ["flat", "flat", "Flat", "house", "🏠", "ｆ", "", None]
        ),
        "room_type": rng.choice(["Entire place", "Entire place", "Private room", None]),
        "host_id": str(
            rng.choice([7, 7, 2**53 + 1, 2**53 + 2, 2**63, rng.randrange(100)])
        ),
        "host_response_rate": f"{rng.randint(0, 100)}%",
        "has_availability": rng.choice("tfT"),
        "bathrooms_text": f"{numbers['bathrooms_text'] / 2} shared baths",
        "price": f"${price:,.2f}",
        **cells,
    }


def csv_text(records: list[dict], columns=HEADER, header=None, **dialect) -> str:
    buffer = io.StringIO()
    rows = [
        header or columns,
        *([record.get(name) for name in columns] for record in records),
    ]
    csv.writer(buffer, **{"lineterminator": "\n"} | dialect).writerows(rows)
    return buffer.getvalue()


def generate_synthetic_rows() -> dict[str, list[dict]]:
    rng = random.Random(1)
    return {
        "listings": _make_listings(rng),
        "listing_files": _make_listing_files(rng),
        "listing_feed": _make_listing_feed(rng),
        "prediction_log": _make_prediction_log(rng),
        "sample_points": _make_sample_points(rng),
        "tuning_grids": _make_tuning_grids(),
        "listing_exports": _make_listing_exports(rng),
    }


def _make_dirty_listing(listing_id: int, rng: random.Random, **cells) -> dict:
    dirty_cells = {
        name: rng.choice(EDGE_CASE_CELLS)
        for name in NUMERIC_COLUMNS
        if rng.random() < 0.03
    }
    return listing(listing_id, rng, **dirty_cells | cells)


def _make_listings(rng: random.Random) -> list[dict]:
    ids = [*range(-5, 400), *range(2**53, 2**53 + 100)]
    rows = [
        _make_dirty_listing(i, rng, snapshot_date=day)
        for i in ids
        for day in SNAPSHOTS
        if rng.random() < 0.8
    ]
    rows += [listing(i, market="one price", price="$80.00") for i in range(500, 520)]
    rows += [
        listing(i, market=f"alone {i}", room_type=f"rare {i}") for i in range(520, 528)
    ]
    rows += [
        listing(i, **dict.fromkeys(NUMERIC_COLUMNS, cell))
        for i, cell in enumerate(EDGE_CASE_CELLS, start=600)
    ]
    rows += rng.sample(rows, 40) + [listing(700)] * 300
    return rng.sample(rows, len(rows))


def _make_listing_files(rng: random.Random) -> list[dict]:
    def make_records(n: int = 60) -> list[dict]:
        return [_make_dirty_listing(rng.randrange(10**6), rng) for _ in range(n)]

    base_csv = csv_text(make_records())
    wide_columns = ("title", *reversed(HEADER), "room_type")
    texts = [
        *(
            base_csv,
            base_csv,
            base_csv.rstrip("\n"),
            base_csv + "\n\n7,$9\n",
            csv_text(make_records(700)),
        ),
        "\N{BYTE ORDER MARK}"
        + csv_text(
            make_records(), wide_columns, lineterminator="\r\n", quoting=csv.QUOTE_ALL
        ),
        csv_text(
            make_records(),
            wide_columns,
            [f"{name.title().replace('_', '-')}*" for name in wide_columns],
        ),
        csv_text(
            make_records(), (*HEADER, "Fees & taxes", "fees/and taxes", "É", "é", "?")
        ),
        csv_text(
            [
                record | {"listing_id": rng.choice(["", " 7", "ü"])}
                for record in make_records(9)
            ]
        ),
        *(
            csv_text(make_records(), FEATURES[1:]),
            csv_text(make_records(), (*HEADER, "PRICE")),
            csv_text([]),
            '""\n""\n',
        ),
        *(
            None,
            "",
            "\N{BYTE ORDER MARK}",
            "\r\n\n",
            base_csv + '1,"cut off\nin the',
            base_csv + "," * len(HEADER),
        ),
    ]
    metadata = {"snapshot_date": SNAPSHOTS[0], "fetched_at": MIDNIGHT}
    indexed_texts = enumerate(texts, start=-1)
    return [
        {"file_id": i, "market": rng.choice(MARKETS), "csv_text": text, **metadata}
        for i, text in indexed_texts
    ]


def _make_listing_exports(rng: random.Random) -> list[dict]:
    files = _make_listing_files(rng)
    records = [_make_dirty_listing(i, rng) for i in range(90)]
    texts = [csv_text(records, MODEL_COLUMNS), csv_text(records, ("title", *FEATURES))]
    return files + [
        files[0] | {"file_id": i, "csv_text": text}
        for i, text in enumerate(texts, start=100)
    ]


def _random_timestamp(rng: random.Random) -> datetime | None:
    return (
        None
        if rng.random() < 0.05
        else MIDNIGHT + timedelta(hours=rng.choice([-2400, -1, 0, 0, 11, 23, 24, 50]))
    )


def _make_listing_feed(rng: random.Random) -> list[dict]:
    events = []
    for event_id in range(600):
        event = _make_dirty_listing(
            rng.choice([None, 3, *rng.sample(range(450), 8)]),
            rng,
            market=rng.choice([*MARKETS, "new"]),
        )
        events.append(
            event
            | {
                "event_id": event_id,
                "scraped_at": _random_timestamp(rng),
                "sent_at": MIDNIGHT,
            }
        )
    events += rng.sample(events, 50) + events[:1] * 300
    return rng.sample(events, len(events))


def _make_prediction_log(rng: random.Random) -> list[dict]:
    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice([None, nan, inf, -inf, -1.0, -0.0, 0.0, 25.0, -2e3, 1e5])
            if rng.random() < 0.1
            else value
        )

    labels = [float(rng.randrange(20, 400)) for _ in range(3000)]
    pairs = [
        (
            rng.choice(["a"] * 6 + ["A", None]),
            maybe_corrupt(y),
            maybe_corrupt(round(rng.gauss(y, 30), 1)),
        )
        for y in labels
    ]
    pairs += [("flat", label, 100.1) for label in labels[:50]] + [
        ("one label", 0.1, label) for label in labels[:50]
    ]
    pairs += [("broken", 80.0, nan), ("single", 80.0, 90.0)]
    return [
        {
            "log_id": i,
            "listing_id": i % 97,
            "market": rng.choice(MARKETS),
            "scored_at": _random_timestamp(rng),
        }
        | {"model_name": model, "label": label, "prediction": prediction}
        for i, (model, label, prediction) in enumerate(rng.sample(pairs, len(pairs)))
    ]


def _make_sample_points(rng: random.Random) -> list[dict]:
    batches = [-(2**31), -1, 1, 2, 5, 65_535, 65_536, 200_000, 2**31 - 1]
    points = [
        (rng.choice([1, 1, 2, 3]), rng.choice(batches), rng.random(), rng.random())
        for _ in range(900)
    ]
    points += [
        (4, 1, None, 0.5),
        (4, 2, 0.5, nan),
        (4, 3, 0.6, 0.8),
        (4, 3, 0.0, -0.0),
        (4, 9, 1.0, 0.0),
    ]
    points += [(5, 1, -0.1, 0.2)]
    return [
        dict(zip(("point_id", "run_id", "batch_no", "x", "y"), (i, *point)))
        for i, point in enumerate(points)
    ]


def _make_tuning_grids() -> list[dict]:
    entries = [
        ("shared", None, "penalty", [0.0, 40.0, 40.0]),
        ("shared", "linear", "l1_share", [0.5, 1.0]),
        ("shared", "linear", "penalty", None),
        ("untuned", None, None, None),
        ("trees", "tree", "max_depth", [30.0]),
        ("trees", "tree", "max_depth", [0.0, 2.0, 9.0, 2.5, 31.0]),
        ("trees", "tree", "min_gain", [0.0, 900.0]),
        ("broken", "glm", "penalty", [-1.0, None, nan, inf, 3.0]),
        ("broken", "glm", "Penalty", [7.0]),
        ("broken", "linear", "l1_share", [1.5]),
        ("broken", "tree", "min_gain", []),
        ("unknown", "spline", "knots", [3.0]),
    ]
    columns = ("entry_id", "grid_name", "model_family", "param_name", "param_values")
    return [dict(zip(columns, (i, *entry))) for i, entry in enumerate(entries)]
