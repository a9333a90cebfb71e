"""Generate random test data for all twelve tables, using low-cardinality values to force collisions.

The data deliberately includes name spelling variants, sensors shared between stations, negative and very large
keys, duplicate and corrupt landing pages, and referential integrity violations in every table relationship.
"""

import random
from datetime import datetime, timedelta, timezone

from hazemark import schema
from hazemark.schema import Table
from tests.builders import UNIT, at, make_location_record, page, make_reading_record

COUNTRY_NAMES = [
    "Avalon",
    "AVALON",
    "Brigadoon",
    "Camelot",
    "Old Camelot",
    "Dún",
    "Eden",
    "",
]
TOWNS = ["Newport", "NEWPORT", " newport\t", "Münden", "Munden", "Glen", "　"]
STATION_IDS = [0, -7, 2**40, *range(1, 60)]
SENSOR_IDS = [0, -3, 2**41, *range(1, 40)]
UNITS = [UNIT, UNIT, UNIT, "ug/m3", ""]
VALUES = [
    0,
    0,
    7,
    25,
    "25.0001",
    "30.005",
    48,
    -3,
    -999,
    1000,
    9999,
    "999999.9999",
    "-999999.9999",
]
FETCH_TIMES = ["2024-01-17", "2024-01-30", "2024-01-30T00:00:00.000001", "2024-02-02"]


def generate_messy_tables(seed: int) -> dict[Table, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value, null_rate: float = 0.06):
        return None if rng.random() < null_rate else value

    def make_timestamp(min_day: int = 22) -> datetime:
        day = rng.randint(min_day, 31)
        hour = choice([0, 0, 1, 2, 3, 5, 12, 23])
        return at(
            "2023-12-31",
            days=day,
            hours=hour,
            microseconds=choice([0, 0, 0, 1, -1, 1_800_000_000]),
        )

    def make_pages(
        requested_ids: list, record_factory, max_records: int
    ) -> list[tuple]:
        page_rows = []
        for requested_id in requested_ids:
            for fetched_at in rng.sample(FETCH_TIMES, rng.randint(1, 3)):
                for page_number in range(choice([1, 1, 2]), choice([3, 4])):
                    records = [
                        maybe_null(record_factory())
                        for _ in range(rng.randint(0, max_records))
                    ]
                    body = (
                        choice([None, "", '{"results":[{', "{}"])
                        if rng.random() < 0.06
                        else records
                    )
                    error = "HTTP 500" if rng.random() < 0.03 else None
                    page_rows += [
                        page(requested_id, body, fetched_at, page_number, error)
                    ] * choice([1, 1, 2])
        return page_rows

    def make_country() -> dict:
        country_id = maybe_null(choice([0, 1, 2, 3, 3, 4]))
        code = maybe_null(choice(["AV", "BR", "CA"]))
        return {
            "id": country_id,
            "code": code,
            "name": maybe_null(choice(COUNTRY_NAMES)),
        }

    def make_location() -> dict:
        return make_location_record(
            maybe_null(choice(STATION_IDS)),
            maybe_null(choice(TOWNS)),
            maybe_null(
                choice(["Plaza", "Plaza", "Park", "", "x" * 300, "Mill", "y" * 301])
            ),
            provider=maybe_null({"name": maybe_null("City")}),
            coordinates=maybe_null(
                {
                    "latitude": maybe_null(choice([10, 10, 10.001, 90, -90.5])),
                    "longitude": maybe_null(20.5),
                }
            ),
        )

    def make_station_detail() -> dict:
        def make_sensor() -> dict:
            parameter = {
                "id": maybe_null(choice([2, 2, 5, 1, 6, 99])),
                "units": maybe_null(choice(UNITS)),
            }
            return {
                "id": maybe_null(choice(SENSOR_IDS)),
                "parameter": maybe_null(parameter),
            }

        return {
            "sensors": maybe_null(
                [maybe_null(make_sensor()) for _ in range(rng.randint(0, 7))]
            )
        }

    def make_reading() -> dict:
        timestamp = (
            make_timestamp()
            .astimezone(timezone(timedelta(hours=choice([0, 0, -3, 5.5]))))
            .isoformat()
        )
        value = choice(
            [*VALUES, 25.00005, 12.34565, " 4e1 ", 1e6, True, "NaN", rng.uniform(0, 60)]
        )
        return make_reading_record(
            maybe_null(choice([timestamp] * 12 + [timestamp[:19], timestamp[:10], ""])),
            maybe_null(value),
        )

    station_keys = [-2, 0, 2**45, *range(1, 22)]
    station_foreign_keys = [*station_keys, 404]
    fact_keys = {
        (
            choice(station_foreign_keys),
            make_timestamp(-3),
            choice(["pm25", "no2", "o3", "PM25"]),
        )
        for _ in range(2000)
    }
    fact_keys |= {
        (choice(station_foreign_keys), make_timestamp(), choice(["pm25", "no2"]))
        for _ in range(1500)
    }
    fact_keys |= {
        (key, at("2024-01-26", hours=hour), "pm25")
        for key in station_keys
        for hour in range(60)
    }
    feed_rows = [
        (
            i,
            make_timestamp(),
            *map(
                maybe_null,
                (
                    choice(station_foreign_keys),
                    make_timestamp(28),
                    parameter,
                    choice(VALUES),
                    choice(UNITS),
                ),
            ),
        )
        for i in range(-5, 1500)
        for parameter in [choice(["pm25", "pm25", "no2", "no2", "", "p" * 51])]
    ]
    localities = rng.sample(
        [(town, code) for town in TOWNS for code in ("AV", "BR")], 8
    )
    return {
        schema.TARGETS: [
            (
                i,
                choice(["{}", " {}\n"]).format(choice([*COUNTRY_NAMES, "Nowhere"])),
                choice(TOWNS),
            )
            for i in rng.sample(range(-20, 100), 50)
        ],
        schema.COUNTRY_PAGES: make_pages([None], make_country, 20),
        schema.LOCATION_PAGES: make_pages([1, 2, 3, 4], make_location, 40),
        schema.SENSOR_PAGES: make_pages(STATION_IDS[:-2], make_station_detail, 6),
        schema.MEASUREMENT_PAGES: make_pages(SENSOR_IDS[:-2], make_reading, 40),
        schema.FEED: feed_rows + rng.choices(feed_rows, k=300),
        schema.COUNTRIES: [
            (7, 1, "AV", "Avalon"),
            (3, 2, "BR", "Brigadoon"),
            (9, 50, "AV", "AVALON"),
        ],
        schema.PARAMETERS: [
            (4, 2, "pm25", UNIT),
            (2, 5, "no2", UNIT),
            (9, 1, "pm10", "ppm"),
        ],
        schema.LOCALITIES: [
            (key, *locality, choice(COUNTRY_NAMES[:3]))
            for key, locality in enumerate(localities, -1)
        ],
        schema.STATIONS: [
            (
                key,
                station_id,
                choice(["Plaza", "Park"]),
                maybe_null(choice(["City", "city"]), 0.3),
            )
            + (
                maybe_null(choice([10.0, 10.001, 10.13, 95.0])),
                maybe_null(choice([180.0, -179.999, 179.9])),
                choice([-1, 0, 1, 2, 99]),
            )
            for key, station_id in zip(
                station_keys, rng.sample(STATION_IDS, len(station_keys))
            )
        ],
        schema.FACTS: [
            (*key, 5 if key[0] == 3 else choice(VALUES), choice(UNITS))
            for key in sorted(fact_keys)
        ],
        schema.WATERMARKS: [
            (key, parameter, maybe_null(make_timestamp(18), 0.3))
            for key in station_foreign_keys
            for parameter in rng.sample([4, 2, 9, 77], 3)
        ],
    }
