"""A small dataset of edge cases the jobs must handle. All rows and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.sources.tables import table_path

HOT_USER_ID = "77"
# Users 125 and 908 have a hash key collision. The last two ids sort differently in UTF-8 and UTF-16.
EDGE_CASE_IDS = ["", " 9", "9 ", "a|b", "0:9", "é", "é", "Ｚ", "\U0001f600"]
USERS = [str(number) for number in range(1, 61)] + [
    "125",
    "908",
    "user",
    *EDGE_CASE_IDS,
]
CATALOG_ISBNS = [
    f"{number:09d}{'X' if number % 7 == 0 else number % 10}" for number in range(70)
]
MALFORMED_ISBNS = [
    "000000007x",
    "00000007X",
    "0-000-00001-1",
    "0000000011é",
    "º0000000022",
    "item",
]
BOOKS = CATALOG_ISBNS + MALFORMED_ISBNS + EDGE_CASE_IDS
EDGE_CASE_RATINGS = [
    0.0,
    -0.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -2.0,
    -1.0,
    7.5,
    0.3,
    20.0,
]
EDGE_CASE_RATING_TEXTS = [
    "",
    " 7 ",
    "\t8",
    *"n/a 5d 7,5 1e1 nan 1e999 1e-999 +6 9. .5".split(),
]
MALFORMED_LINES = [
    "",
    "junk",
    '"1;""2"""',
    '";""2"";""3"""',
    '"1";"";"3"',
    "1,2,3",
    '"1";"2";"3" ',
]
START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
EDGE_CASE_TIMESTAMPS = [
    None,
    START_TIME,
    START_TIME - timedelta(seconds=1),
    datetime(1969, 12, 31, 23, tzinfo=UTC),
]

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_ID_COLUMNS = {"user_id": _TEXT, "item_id": _TEXT}


def generate_tables() -> dict[str, pa.Table]:
    """Generate all input tables deterministically, keyed by table name."""
    rng = random.Random(5)
    rating_log = _generate_rating_log(rng)
    readers = [
        (
            user,
            rng.choice([None, "", " ", "Ur", " UR ", "Öd"]),
            rng.choice([None, 4, 5, 25, 110]),
        )
        for user in [*USERS[5:], HOT_USER_ID, "idle"]
    ]
    user_ids = [*USERS, HOT_USER_ID, None, "new"]
    item_ids = [*BOOKS, None]
    requests = [
        (i, rng.choice(user_ids), rng.choice(item_ids), _random_timestamp(rng))
        for i in range(60)
    ]
    requests += [
        (60, None, None, None),
        (61, HOT_USER_ID, CATALOG_ISBNS[0], START_TIME),
        *requests[::4],
    ]
    featured = [
        (CATALOG_ISBNS[0], "spring"),
        (CATALOG_ISBNS[30], None),
        ("", "blank"),
        ("unrated", "spring"),
    ]
    return {
        "ratings": _build_table(
            rating_log, seq=_LONG, **_ID_COLUMNS, rating=_DOUBLE, rated_at=_TIME
        ),
        "rating_lines": _lines(_generate_rating_lines(rng), "ratings"),
        "book_lines": _lines(_generate_book_lines(rng), "books"),
        "readers": _build_table(readers, user_id=_TEXT, country=_TEXT, age=pa.int32()),
        "rating_changes": _build_table(
            _generate_change_feed(rng, rating_log),
            change_id=_LONG,
            **_ID_COLUMNS,
            op=_TEXT,
            rating=_DOUBLE,
            changed_at=_TIME,
        ),
        "rec_requests": _build_table(
            requests, request_id=_LONG, **_ID_COLUMNS, requested_at=_TIME
        ),
        "featured_books": _build_table(featured, item_id=_TEXT, campaign=_TEXT),
    }


def write(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write the tables to `data_dir` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def format_csv_line(fields: list[str], wrapped: bool) -> str:
    """Format fields as a semicolon-delimited CSV line, quoting the whole line if `wrapped`."""
    quoted = [_quote(field) for field in fields]
    return _quote(";".join([fields[0], *quoted[1:]])) if wrapped else ";".join(quoted)


def _quote(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _build_table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.table(list(map(list, zip(*rows))), schema=pa.schema(columns))


def _lines(lines: list[str], prefix: str) -> pa.Table:
    rows = [
        (3 * i + 1, f"{prefix}-{i // 150}.csv", line) for i, line in enumerate(lines)
    ]
    return _build_table(rows, line_no=_LONG, file_name=_TEXT, line=_TEXT)


def _random_user_book_pair(rng: random.Random) -> tuple[str, str]:
    """Sample a skewed (user, book) pair: the hot user gets a third of the rows and a few books dominate."""
    if rng.random() < 1 / 3:
        return HOT_USER_ID, rng.choice(CATALOG_ISBNS[:12])
    return rng.choice(USERS), rng.choice(
        BOOKS if rng.random() < 0.8 else CATALOG_ISBNS[:4]
    )


def _random_rating(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_RATINGS)
        if rng.random() < 0.2
        else float(rng.randint(1, 10))
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    timestamp = START_TIME + timedelta(hours=rng.randrange(24 * 70))
    return rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.15 else timestamp


def _generate_rating_log(rng: random.Random) -> list[tuple]:
    rows = [
        (*_random_user_book_pair(rng), _random_rating(rng), _random_timestamp(rng))
        for _ in range(600)
    ]
    rows += [
        (None, CATALOG_ISBNS[0], 5.0, START_TIME),
        ("1", None, 5.0, START_TIME),
        ("loner", "rare", 4.0, START_TIME),
    ]
    # Books "up" and "down" have a cosine similarity of exactly 0, which is user "r"'s only link to "down".
    rows += [
        ("p", "up", 2.0, START_TIME),
        ("p", "down", 1.0, START_TIME),
        ("q", "up", 1.0, START_TIME),
    ]
    rows += [("q", "down", -2.0, START_TIME), ("r", "up", 6.0, START_TIME)]
    return [(2**33 + 7 * i, *row) for i, row in enumerate(rows + rows[::25])]


def _generate_change_feed(rng: random.Random, rating_log: list[tuple]) -> list[tuple]:
    rows = []
    for change_id in range(150):
        _, user, book, rating, rated_at = rng.choice(rating_log)
        if rng.random() < 0.3:
            user = rng.choice([user, "new", "newer"])
            book = rng.choice([*BOOKS, "fresh"])
        op = rng.choice(["put"] * 10 + ["delete"] * 5 + ["PUT", "", None])
        changed_at = rng.choice(
            [rated_at, _random_timestamp(rng), START_TIME + timedelta(days=80)]
        )
        rows.append(
            (
                change_id,
                user,
                book,
                op,
                rng.choice([rating, _random_rating(rng)]),
                changed_at,
            )
        )
    latest_time = START_TIME + timedelta(days=90)
    rows.append((150, "loner", "rare", "delete", None, latest_time))
    rows.append((151, "solo", "unique", "put", 8.0, latest_time))
    return rows + rows[::6] + [(152, None, CATALOG_ISBNS[0], "put", 5.0, latest_time)]


def _generate_rating_lines(rng: random.Random) -> list[str]:
    lines = [
        format_csv_line(["user", "item", "rating"], wrapped)
        for wrapped in (True, False)
    ]
    for _ in range(550):
        rating_text = (
            rng.choice(EDGE_CASE_RATING_TEXTS)
            if rng.random() < 0.15
            else str(rng.randint(-1, 11))
        )
        lines.append(
            format_csv_line(
                [*_random_user_book_pair(rng), rating_text], wrapped=rng.random() < 0.7
            )
        )
    lines += [*MALFORMED_LINES, lines[5] + lines[6], lines[7][:-1], '"' * 9_000]
    rng.shuffle(lines)
    colliding_rows = [
        [user, book, "7"] for user in ("125", "908") for book in CATALOG_ISBNS[20:23]
    ]
    return lines + [format_csv_line(fields, wrapped=True) for fields in colliding_rows]


def _generate_book_lines(rng: random.Random) -> list[str]:
    texts = [
        "Plain",
        "",
        " Padded ",
        "A; B",
        'A "B"',
        '";"',
        '""',
        "Back\\",
        "Žluť",
        'x"' * 4_000,
    ]
    lines = [
        format_csv_line(["item", "title", "author"], wrapped)
        for wrapped in (True, False)
    ]
    for book in [
        *CATALOG_ISBNS[:64],
        *CATALOG_ISBNS[:64:5],
        "item",
        "é",
        "unrated",
        "",
    ]:
        fields = [book, *rng.choices(texts, k=rng.choice([1, 2, 2, 4, 4, 4, 4, 4]))]
        lines.append(format_csv_line(fields, wrapped=rng.random() < 0.6))
    lines += [*MALFORMED_LINES, lines[4][:-1], '"1";"A"B";"C"', '"1;""A""B"";""C"""']
    rng.shuffle(lines)
    return lines
