"""Small test datasets. All data, including the malformed CSV, is synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyreel.sources.tables import SCHEMAS, table_path

SMALLEST, LARGEST = -(2**63), 2**63 - 1
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799
EPOCH = datetime(1970, 1, 1)
DAY = 86400

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

USER_IDS = [*range(1, 56), 0, -4, 2**24, 2**24 + 1, 2**53 + 1, SMALLEST, LARGEST]
MOVIE_IDS = [*range(1, 41), 0, -9, 2**32 + 1, SMALLEST, LARGEST]
EDGE_CASE_SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    -0.5,
    -0.0,
    0.0,
    3.75,
    10.0,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    999999999,
    1000000000,
    978307199,
    978307200,
    1600000000000,
]
EDGE_CASE_TIMESTAMPS += [
    FIRST_SECOND - 1,
    FIRST_SECOND,
    LAST_SECOND,
    LAST_SECOND + 1,
    SMALLEST,
    LARGEST,
]
TITLES = [
    None,
    "",
    "(1999)",
    '  A "B", C  (1987) ',
    "Running (2007-)",
    "Twice (1990) (2001)",
]
TITLES += [
    "Tab (1999)\t",
    "Line (1999)\n",
    "Wide (１９９９)",
    "霧 (0042)",
    "x" * 5000 + " (2010)",
]
GENRES = [
    None,
    "",
    "|",
    "Drama",
    " drama |DRAMA||Comedy",
    "Comédie Noire|Horror",
    "Horror|Sport",
]


def to_arrow(rows: list[tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(c, _ARROW_TYPES[dtype])
            for (name, dtype), c in zip(fields, columns)
        }
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table to ``data_dir`` as up to three Parquet files; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        path = Path(table_path(data_dir, name))
        path.mkdir(parents=True)
        for part in range(3 if rows else 1):
            pq.write_table(
                to_arrow(rows[part::3], schema), path / f"part-{part}.parquet"
            )
    return str(data_dir)


def corrupt_files_without_values(
    data_dir: Path, column: str, values: Sequence[int]
) -> None:
    """Corrupt the data pages of Parquet files whose ``column`` contains none of ``values``.

    Footers are left intact, so a read succeeds only if it skips those files' row groups.
    """
    files = list(data_dir.rglob("*.parquet"))
    unmatched_files = [
        f for f in files if set(values).isdisjoint(pq.read_table(f)[column].to_pylist())
    ]
    assert len(unmatched_files) > len(files) / 2
    for file in unmatched_files:
        content = file.read_bytes()
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + b"\xff" * (footer_start - 4) + content[footer_start:]
        )
        file.with_name(f".{file.name}.crc").unlink()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with dirty data, hot movie and user keys, and many duplicate rows."""
    rng = random.Random(7)
    ratings = _make_edge_case_ratings(rng)
    catalogue_ids = [*MOVIE_IDS[3:], 50, 51, 52, 777, *range(1000, 1300)]
    movies = [
        (movie, rng.choice(TITLES), rng.choice(GENRES)) for movie in catalogue_ids
    ]
    update_times = [None, datetime(2023, 7, 1), datetime(2024, 3, 10, 2, 30)]
    updates = [
        (
            rng.choice([None, 888, *MOVIE_IDS[:12]]),
            rng.choice(TITLES),
            rng.choice(GENRES),
        )
        for _ in range(60)
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": _make_edge_case_feed(rng, ratings),
        "movie_updates": [
            (i - 5, rng.choice(update_times), *row)
            for i, row in enumerate(updates + movies[20:24])
        ],
        "wanted_cells": [
            (
                rng.choice([None, 999, *USER_IDS]),
                rng.choice([None, 777, *[7] * 30, *MOVIE_IDS]),
            )
            for _ in range(400)
        ],
        "rating_lines": _number_lines(_make_edge_case_rating_files(rng)),
        "movie_lines": _number_lines(_EDGE_CASE_MOVIE_FILES),
    }


def _make_edge_case_ratings(rng: random.Random) -> list[tuple]:
    def make_row(user: int, movie: int) -> tuple:
        score = (
            min(
                max(round(rng.gauss(4 + movie % 5 + (user % 2 == movie % 2), 1.5)), 1),
                10,
            )
            / 2
        )
        ts = rng.randrange(900_000_000, 1_200_000_000)
        return (
            None if rng.random() < 0.02 else user,
            None if rng.random() < 0.02 else movie,
            rng.choice(EDGE_CASE_SCORES) if rng.random() < 0.06 else score,
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.04 else ts,
        )

    rows = [make_row(rng.choice(USER_IDS), rng.choice(MOVIE_IDS)) for _ in range(2200)]
    rows += [make_row(user, movie) for user in range(1000, 2300) for movie in (7, 8)]
    rows += [make_row(3, rng.randrange(1000, 1320)) for _ in range(1300)]
    rows += [(5, 9, 4.5, 1_000_000_000)] * 1200
    rows += [
        (3, 11, 1.0 + i // 2 % 3, 1_100_000_000 + i * 1800 + i // 7) for i in range(60)
    ]
    rows += [(user, 50, None, 950_000_000) for user in USER_IDS[:25]]
    rows += [
        (user, 51, None if i < 21 else 4.0, 950_000_000 + i)
        for i, user in enumerate(USER_IDS)
    ]
    rows += [(user, 52, 3.7, 960_000_000) for user in USER_IDS[:30]]
    rows += [
        (9001, None, 2.0, 970_000_000),
        (9002, 9002, 1234.5, None),
        (None, None, None, None),
    ]
    rows += [
        (9100 + i, 9100 + i + step, 3.0, 980_000_000)
        for i in range(12)
        for step in (0, 1)
    ]
    rng.shuffle(rows)
    return rows


def _make_edge_case_feed(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    # The second timestamp falls in a daylight saving gap in the test session's time zone.
    base_times = [
        datetime(2023, 7, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 30, 23, 59),
    ]
    delays = [-1, 0, 1, 600, 600, 600, DAY - 1, DAY, DAY + 1, 400 * DAY]
    payloads: list[tuple] = []
    deliveries = []
    for delivery_id in rng.sample(range(-50, 5000), 2400):
        arrival_time = rng.choice(base_times) + timedelta(
            days=rng.randrange(4), seconds=rng.randrange(40) / 4
        )
        user, movie, score, ts = rng.choice(ratings)
        if rng.random() < 0.6:
            user = rng.choice([70_000] * 9 + [70_001])
        if rng.random() < 0.1:
            movie = rng.randrange(5000, 5004)
        if rng.random() < 0.8:
            ts = math.floor((arrival_time - EPOCH).total_seconds()) - rng.choice(delays)
        new_payload = (user, movie, rng.choice([score, 2.5]), ts)
        payloads.append(
            rng.choice(payloads) if payloads and rng.random() < 0.15 else new_payload
        )
        deliveries.append(
            (delivery_id, arrival_time.day % 4, arrival_time, *payloads[-1])
        )
    return [*deliveries, (6000, 9, datetime(2024, 6, 1), None, None, None, None)]


def _make_edge_case_rating_files(rng: random.Random) -> list[list[str]]:
    values = [
        "7",
        "+07",
        " 7 ",
        "-3",
        "7.0",
        ".5",
        "4.5e0",
        "1e999",
        "NaN",
        "NULL",
        "",
        "４",
        "1d",
    ]
    values += [
        '"8"',
        '" 8"',
        '"3,5"',
        "\t7",
        str(LARGEST),
        str(LARGEST + 1),
        "0x1F",
        "1_0",
    ]
    malformed_lines = ["", "   ", "\t", "1,2", "1,2,3,4,5"]
    malformed_lines += ['1,"2,3,4', '1,2"x,3,4', '1,"2"x,3,4', '1, "2",3,4']
    headers = [
        "userId,movieId,rating,timestamp",
        '\N{ZERO WIDTH NO-BREAK SPACE}"TIMESTAMP", Rating ,app,movieid,UserID',
        "rating,userId,rating,movieId",
        'userId,"movieId,rating,timestamp',
    ]

    def make_lines(n_lines: int) -> list[str]:
        return [",".join(rng.choices(values + ["3"] * 40, k=5)) for _ in range(n_lines)]

    long_line = '1,2,"' + 'a, ""b"" ' * 20_000 + '",3,4'
    sizes = (400, 60, 20, 5)
    files = [
        [header, *make_lines(n), *malformed_lines, long_line, header]
        for header, n in zip(headers, sizes)
    ]
    return [*files, [headers[0]], ["", "1,2,3,4"]]


_EDGE_CASE_MOVIE_FILES = [
    [
        "movieId,title,genres",
        '1,"A ""B"", C (1999)",Drama|Comedy',
        '1,"",',
        "7.0, padded , x",
    ],
    ["Genres,MOVIEID", '"""",2', "a,3,surplus", '"open,4', ",", " ", "Genres,MOVIEID"],
    [
        "title,movieId,genres",
        "霧" * 4000 + ",5,Ünï",
        'say "no",6,x',
        '"a","-7","b"',
        "short",
    ],
]


def _number_lines(files: list[list[str]]) -> list[tuple]:
    return [
        (i - 1, line_no, text)
        for i, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]
