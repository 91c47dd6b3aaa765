"""Test datasets. All names, text and malformed records are synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.sources.tables import SCHEMAS, table_path

# Unicode characters that would be invisible as literals in source code.
NO_BREAK = "\N{NO-BREAK SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
COMBINING_ACCENT = "\N{COMBINING ACUTE ACCENT}"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_parquet(path: Path | str, table: str, rows: list[tuple]) -> str:
    """Write rows to a Parquet file using the named table's schema."""
    fields = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to a data directory; omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def _assign_lines_to_files(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Assign file IDs and non-contiguous line numbers, skewing about half the lines to one file."""
    file_ids = [-3, 1, 1, 1, 2, 2**40]
    return [
        (rng.choice(file_ids), 97 * index - 500, line)
        for index, line in enumerate(lines)
    ]


def _generate_text_lines(rng: random.Random) -> list[str]:
    words = (
        "the the the a of sea sea whale whale, (whale) Whale whale's Ahab Ahab’s ocean o-c-e-a-n"
        " death Death's NATURE-death creature creatures Don't café élan 4x --- Zed море 🌊"
    ).split(" ")
    words += [
        "",
        "",
        "a\tb",
        f"x{NO_BREAK}y",
        f"e{COMBINING_ACCENT}",
        "\x1c",
        "\x85",
        '"q"',
        "\\",
    ]
    words += [LINE_SEPARATOR, ZERO_WIDTH]
    lines = [
        " ".join(rng.choices(words, k=rng.choice([1, 1, 2, 5, 9]))) for _ in range(500)
    ]
    lines += ["", "", "   ", " a  b  ", "\t", " ".join(rng.choices(words, k=3000))] * 2
    rng.shuffle(lines)
    return lines


def _generate_records(rng: random.Random) -> list[str]:
    tied = [
        f"{n},Ann,Town,{state},1,Road"
        for n in range(40)
        for state in (" North", "South\t")
    ]
    edge_cases = [
        "a,b,c,",
        "a,b,c,,e",
        "a,b",
        "",
        ",,,,",
        "a,b,c, ",
        '1,"Lee, Jo",Town,East,2',
        ",,,é",
    ]
    edge_cases += ["id,name,town,state", "a,b,c,north,,,", f"a,b,c,N{NO_BREAK}"]
    edge_cases += ["a,b,c,x\ty," + "z" * 5000]
    return tied + rng.choices(edge_cases, k=90)


_PLACES = [
    ("Asia", "Jordan", None, "Port"),
    ("Asia", "Jordan", None, "Dune"),
    ("ASIA", "JORDAN", None, ' "port"'),
    ("Europe", "Aland", None, "Hill"),
    ("Europe", "Aland", "", "Hill"),
    ("Europe", "Aland", None, "Vale, Old Town"),
    ("Africa", "Bland", None, "Port"),
    ("Africa", "Bland", "West", "Bogotá"),
    ("America", "US", "One", "Twin"),
    ("America", "US", "Two", "Twin"),
    ("America", "US", None, "007"),
    (None, None, None, None),
    ("", "", "", ""),
    (" Asia", "Cland", None, f"Tab\there{ZERO_WIDTH}"),
]

_CAPITALS = [
    ("Jordan", "Port"),
    ("Jordan", "Port"),
    ("Aland", "Vale, Old Town"),
    ("Aland", "Hill"),
    (f"ALAND{ZERO_WIDTH}", '"HILL"'),
    ("Bland", "Bogotá"),
    ("Bland", "Bogot"),
    ("Dland", "Port"),
    ("US", "007"),
    ("Nowhere", "Nothing"),
    ("", ""),
]


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    start_dates = [dt.date(2010, 12, 20), dt.date(2011, 3, 5), dt.date(2011, 12, 15)]
    start_dates += [dt.date(2012, 2, 20), dt.date(2013, 6, 20), dt.date(2016, 10, 20)]
    special_char_place = ("Asia", "Cland", None, 'Line\nbreak "and\\" #more')
    for index, place in enumerate([*_PLACES, special_char_place]):
        for start in start_dates:
            drift = 0.0
            for date in (start + dt.timedelta(days) for days in range(24)):
                drift = 0.8 * drift + rng.gauss(0, 3)
                seasonality = 15 * math.cos(date.timetuple().tm_yday / 58 + index)
                temp = (
                    50.0
                    if place[3] == "Dune"
                    else round(7 * index + seasonality + drift, 1)
                )
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                    delay = dt.timedelta(rng.choice([1, 1, 1, 1, 8, 20, 900]))
                    edge_value = rng.choice(
                        [-99.0, -90.0, -89.9, None, math.nan, math.inf, 0.0, -0.0]
                    )
                    value = (
                        edge_value
                        if rng.random() < 0.08 and place[3] != "Dune"
                        else temp
                    )
                    received_at = dt.datetime.combine(date + delay, dt.time())
                    rows.append(
                        (*place, date.month, date.day, date.year, value, received_at)
                    )
        invalid_dates = [
            (2, 30, 2012),
            (13, 1, 2012),
            (1, 0, 2012),
            (1, 1, 201),
            (None, None, None),
        ]
        invalid_dates += [(2**31 - 1,) * 3, (-(2**31),) * 3]
        rows += [
            (*place, *date, 40.0 + index, dt.datetime(2012, 1, 1))
            for date in invalid_dates
        ]
    rows += [(*_PLACES[0], 3, 9, 2011, 33.3, dt.datetime(2011, 3, 13, 2, 30))] * (
        len(rows) // 2
    )
    rng.shuffle(rows)
    return rows


def _format_csv_line(values: tuple, rng: random.Random) -> str:
    texts = ["" if value is None else str(value) for value in values]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    return ",".join(
        q if "," in t or rng.random() < 0.2 else t for t, q in zip(texts, quoted)
    )


def _generate_reading_lines(rng: random.Random) -> list[str]:
    temps = [
        "61.5",
        " 70 ",
        "+5",
        "6.4E+01",
        "-99",
        "-90",
        "-89.9",
        "NaN",
        "n/a",
        "",
        "71°",
        "7d",
    ]
    temps += ["1e999", "3,5", "0x1p3", "Infinity"] + [
        str(n / 10) for n in range(300, 900, 17)
    ]
    dates = [
        ("3", "1", "2014"),
        ("03", " 2 ", "2014"),
        ("Mar", "+3", "20l4"),
        ("", "", ""),
    ]
    dates += [("12", "7.0", "99999999999"), ("12", "31", "2015")]
    lines = [
        _format_csv_line(
            (*rng.choice(_PLACES), *rng.choice(dates), rng.choice(temps)), rng
        )
        + rng.choice(["", "", "", ",extra", ',"' + "x" * 5000])
        for _ in range(700)
    ]
    lines += [
        "Region,Country,State,City,Month,Day,Year,AvgTemperature",
        "",
        " \t",
        ",,,,,,,",
    ] * 2
    lines += [
        "Asia,Jordan,,Port,1,1",
        '"Asia,Jordan,,Port,1,1,2014,50',
        "Region,a,b,c,1,1,1,5",
    ]
    lines += ['Asia,Jordan,,Port,1,1,2014,"120', 'Asia,"Jor"dan,,Po""rt,1,1,2014,121']
    rng.shuffle(lines)
    return lines


def _generate_ratings(rng: random.Random) -> list[tuple]:
    users = [-5, 0, 2**32 + 1, 2**63 - 1, *range(1, 45)]
    items = [-(2**63), 2**32 + 1, *range(1, 25)]
    gap_seconds = [0, 0, 1, 600, 1799.999999, 1800, 1800, 5000, 86400 * 200]
    rows = []
    for user in users:
        # In 2017, this is just before daylight saving time starts in New York.
        rated_at = dt.datetime(rng.choice([2017, 2017, 2019]), 3, 12, 1, 45)
        for item in rng.sample(items, rng.choice([2, 9, 20, 22, len(items)])):
            rated_at += dt.timedelta(seconds=rng.choice(gap_seconds))
            rating = 1 + (user % 3) * (item % 5) / 2
            rows.append((user, item, rating, rated_at))
            if rng.random() < 0.2:
                second_rating = rng.choice(
                    [rating, 0.5, 5.0, None, math.nan, -math.inf]
                )
                rows.append((user, item, second_rating, rng.choice([rated_at, None])))
    rated_at = dt.datetime(2020, 1, 1)
    chain_rows = [
        (100 + n + step, 100 + n, 3.0, rated_at) for n in range(12) for step in (0, 1)
    ]
    isolated_rows = [
        (900, 900, 4.0, None),
        (901, 901, None, rated_at),
        (902, 902, 0.0, rated_at),
    ]
    rows += (
        chain_rows
        + isolated_rows
        + [(902, 902, -0.0, rated_at)]
        + [rows[0]] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def _format_rating_lines(ratings: list[tuple], rng: random.Random) -> list[str]:
    suffixes = ["", "::100", "::100", "::7", "::soon", "::200::extra", "::"]
    return [
        f"{user:{rng.choice(['d', '+05d'])}}:: {item} ::{rating}{rng.choice(suffixes)}"
        for user, item, rating, _ in ratings
        if rating is not None and math.isfinite(rating)
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    text_lines = _generate_text_lines(rng)
    ratings = _generate_ratings(rng)
    malformed = [
        "",
        " ",
        "1::2",
        "1,2,3",
        "x::2::3",
        "1::::3",
        "7.0::2::3",
        "1::2::NaN",
        "::::",
    ]
    malformed += ["1::2::3,5", f"{2**63}::2::3", "1:::2::3"]
    feed = _format_rating_lines(ratings, rng) + 2 * malformed
    rng.shuffle(feed)
    capital_lines = [
        '"country","capital"',
        "",
        "Solo",
        *(_format_csv_line(row, rng) for row in _CAPITALS),
    ]
    capitals = [*_CAPITALS, (None, "Port"), ("Cland", None)]
    timestamps = [
        dt.datetime(2021, 3, 14, 2, 30, 0, 999_999),
        dt.datetime(1969, 12, 31, 23, 59, 58, 5),
    ]
    requests = [
        (
            n,
            rng.choice([user, user, None, 777]),
            rng.choice([item, item, None, 777]),
            timestamps[n % 2],
        )
        for n, (user, item, _, _) in enumerate(ratings[:300])
    ]
    return {
        "book_lines": [
            *_assign_lines_to_files(rng, text_lines),
            (50, 1, "1234"),
            (51, 7, "death"),
        ],
        "documents": [
            (n, rng.choice([text, text, None]), rng.choice(["en", "EN", "", None]))
            for n, text in enumerate(text_lines)
        ],
        "searches": [
            (n, "all", terms)
            for n, terms in enumerate([None, "", "?", "DEATH death", *text_lines[:40]])
        ],
        "record_lines": _assign_lines_to_files(rng, _generate_records(rng)),
        "readings": _generate_readings(rng),
        "reading_lines": _assign_lines_to_files(rng, _generate_reading_lines(rng)),
        "capitals": [(10 * n, *row, None) for n, row in enumerate(capitals)][::-1],
        "capital_lines": list(enumerate(capital_lines))[::-1],
        "ratings": ratings,
        "rating_lines": _assign_lines_to_files(rng, _format_rating_lines(ratings, rng)),
        "rating_feed": [
            (n, rng.choice(timestamps), line) for n, line in enumerate(feed)
        ],
        "score_requests": requests + rng.choices(requests, k=100),
    }
