"""Input tables for the tests. All IDs, titles, ratings and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NEW_YEAR_2000 = 946_684_800
JULY_2024 = 1_719_792_000
SECONDS_PER_DAY = 86_400

# User IDs 5 and 2**32 + 5 collide if truncated to 32 bits.
USER_IDS = [-7, 0, 5, 2**32 + 5, *range(10**10, 10**10 + 36 * 977, 977)]

EDGE_CASE_MOVIES = [
    (-3, '"Big" Day, The (1990)', "Drama| drama |"),
    (0, "Square [1994]", None),
    (1, "Trailing Space (1995) ", ""),
    (2, None, "Comedy||CRIME"),
    (3, "", "Crime"),
    (4, "1984", "Drama"),
    (5, "Wide Digits (１９９４)", "Ünï"),
    (6, "Ends In A Face 2001😀", "Comedy"),
    (7, "A Century Late (2104)", "Drama|Comedy"),
    (2**40, "Series (1992-1994)", "Crime|Drama"),
]
MOVIES = EDGE_CASE_MOVIES + [
    (i, f"Plain {i} ({1950 + 3 * i})", "Drama|Sport") for i in range(8, 22)
]
MOVIE_IDS = [movie_id for movie_id, _, _ in MOVIES[:-1]] + [999]

EDGE_CASE_RATING_LINES = [
    "",
    "\r",
    "user::movie::rating::time",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    "1,2,3,4",
    '"1"::2::3::4',
    "1::2::3,5::4",
    "1::2::NaN::4",
    "1::2::.5::4",
    "1::2::3.::4",
    "1::2::1e0::4",
    "+1::2::3::4",
    "1\t::2::3::4",
    "１::2::3::4",
    "1::2::3::12345678901",
    "1234567890123456789::2::3::4",
    "1::2::5.5::4",
    "1::2::" + "9" * 400 + "::4",
    "1::2::3::4\r\r",
    " 007 :: 8 :: 04.50 :: 0946684799 \r",
    "999999999999999999::9::0::9999999999",
]

EDGE_CASE_MOVIE_LINES = [
    "",
    "movieId::title::genres",
    "::No Id (1990)::Drama",
    "7:::A::B::C",
    " 30 ::Padded Id (1991)::Drama\r",
    "31::No Genres (1992)",
    "32",
    "0::Square [1994]::",
    "8::Plain 8 (1974)::Drama|Sport",
    "9::First Try (1999)::Drama",
    "10::Renamed (1980)::Drama|Sport",
    "9::Corrected (2001)::Drama",
]


def utc_from_epoch(seconds, micros=0):
    """Convert Unix epoch seconds and optional microseconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, timezone.utc) + timedelta(
        microseconds=micros
    )


def write_rows(path, table_name, rows):
    """Write tuples as one Parquet file using the input schema for ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_random_ratings(count, seed, users=USER_IDS, first=NEW_YEAR_2000, days=3_700):
    """Generate random valid ratings, including values that are not multiples of 0.5."""
    rng = random.Random(seed)
    stars = [0.0, 0.5, 1.0, 1.5, 2.5, 3.0, 3.0, 3.3, 3.5, 4.0, 4.0, 4.5, 5.0]
    timestamps = range(first, first + days * SECONDS_PER_DAY)
    return [
        tuple(map(rng.choice, (users, MOVIE_IDS, stars, timestamps)))
        for _ in range(count)
    ]


def make_edge_case_tables():
    """Build all input tables with nulls, out-of-range ratings and boundary timestamps.

    About a third of the ratings are duplicates.
    """
    invalid_ratings = [
        (None, 8, 3.0, NEW_YEAR_2000),
        (None, 8, 3.0, NEW_YEAR_2000),
        (5, None, 3.0, NEW_YEAR_2000),
        (5, 8, None, NEW_YEAR_2000),
        (77, 8, 3.0, None),
        (None, None, None, None),
        *(
            (78, 9, stars, NEW_YEAR_2000)
            for stars in (-1.0, 5.5, float("nan"), float("inf"))
        ),
    ]
    ratings = [
        *make_random_ratings(560, seed=1),
        *(
            (user, 1000 + user % 7, 2.0, NEW_YEAR_2000 + user)
            for user in range(100, 140)
        ),
        *((5, 8, 4.0, ts) for ts in (-1, 0, NEW_YEAR_2000 - 1, NEW_YEAR_2000)),
        *((0, 9, stars, JULY_2024) for stars in (1.0, 1.5, 4.5)),
        *[(USER_IDS[4], 10, 4.0, 1_100_000_007)] * 300,
        *invalid_ratings,
    ]
    new_ratings = [
        *make_random_ratings(
            90, seed=2, users=[*USER_IDS[:9], 501, 502], first=JULY_2024, days=9
        ),
        *((0, 9, stars, JULY_2024) for stars in (2.0, 0.5)),
        (5, 8, 1.0, NEW_YEAR_2000 - 5),
        (503, 4242, 3.0, JULY_2024),
        (5, MOVIES[-1][0], 3.0, JULY_2024 + 400 * SECONDS_PER_DAY),
        *invalid_ratings,
    ]
    delays = [
        (3, 0),
        (SECONDS_PER_DAY, 0),
        (SECONDS_PER_DAY, 1),
        (-60, 0),
        (5 * SECONDS_PER_DAY, 0),
    ]
    feed = []
    for i, rating in enumerate(new_ratings):
        seconds, micros = delays[i % len(delays)]
        sent_ts = min(max(rating[3] or 0, JULY_2024), JULY_2024 + 9 * SECONDS_PER_DAY)
        feed.append((9_000 - i, *rating, utc_from_epoch(sent_ts + seconds, micros)))
    requests = [
        (user, movie, ts)
        for user in (None, 5, 404)
        for movie in (None, 2, 8, 404)
        for ts in (NEW_YEAR_2000, JULY_2024 + 400 * SECONDS_PER_DAY)
    ]
    lines = ["::".join(map(str, rating)) for rating in make_random_ratings(400, seed=3)]
    return {
        "ratings": ratings,
        "movies": MOVIES,
        "rating_feed": feed + feed[::7],
        "score_requests": [(i, *request) for i, request in enumerate(requests * 2)],
        "rating_lines": list(
            enumerate([*lines, *EDGE_CASE_RATING_LINES, *lines[:5]], 1)
        ),
        "movie_lines": list(enumerate(EDGE_CASE_MOVIE_LINES, 1))[::-1],
    }
