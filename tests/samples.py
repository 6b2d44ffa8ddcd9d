"""Two synthetic catalogues: one small enough to verify by hand and one that covers edge cases."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

# Daylight saving time starts early the next day in the test session's time zone.
BASE_TIME = datetime(2025, 3, 8)


def timestamp_at_hour(offset_hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=offset_hours)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_event(
    event_id: int,
    titleid: str | None,
    at: float,
    region: str | None = "US",
    **extra_fields,
) -> dict:
    timestamps = {
        "added_at": timestamp_at_hour(at),
        "received_at": timestamp_at_hour(at),
    }
    return {
        "event_id": event_id,
        **timestamps,
        "titleid": titleid,
        "region": region,
        **extra_fields,
    }


def make_rating_reading(
    reading_id: int, tconst: str, at: float, rating: str | None, votes: int | None
) -> dict:
    timestamps = {
        "observed_at": timestamp_at_hour(at),
        "received_at": timestamp_at_hour(at),
    }
    measures = {"averagerating": rating and Decimal(rating), "numvotes": votes}
    return {"reading_id": reading_id, **timestamps, "tconst": tconst, **measures}


def make_change_event(
    change_id: int, tconst: str | None, at: float, kind: str = "upsert", **extra_fields
) -> dict:
    timestamps = {
        "changed_at": timestamp_at_hour(at),
        "received_at": timestamp_at_hour(at),
    }
    return {
        "change_id": change_id,
        **timestamps,
        "change_type": kind,
        "tconst": tconst,
        **extra_fields,
    }


def delivery(files: dict[str, list[str]]) -> list[dict]:
    """Build ``dump_lines`` records from files named ``<dataset>-<suffix>``, replacing each ``|`` with a tab."""
    lines = [
        {
            "dataset": file_name.split("-")[0],
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text.replace("|", "\t"),
        }
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines, start=1)]


def make_small_tables() -> dict[str, list[dict]]:
    return {
        "title_basics": make_records(
            "tconst titletype primarytitle startyear runtimeminutes genres",
            ("tt1", "movie", "Alpha", 1994, 142, "Drama,Comedy"),
            ("tt2", "movie", '"Beta', 2015, None, "Action,Action"),
            ("tt3", "movie", "Gamma", None, 90, "Drama"),
            ("tt4", "movie", "Delta", 1979, 100, None),
            ("tt5", "short", "Epsilon", 2001, 10, "Animation"),
            ("tt6", "movie", "Zeta", 2029, 95, "Sci-Fi"),
        ),
        "title_ratings": make_records(
            "tconst averagerating numvotes",
            ("tt1", Decimal(9), 1000),
            ("tt2", Decimal(7), 200),
            ("tt3", Decimal(6), 0),
            ("tt4", Decimal(5), 100),
            ("tt5", Decimal(8), 50),
        ),
        "title_akas": make_records(
            "titleid ordering region language isoriginaltitle",
            ("tt1", 1, None, None, True),
            ("tt1", 2, "US", "en", False),
            ("tt1", 3, "US", "es", False),
            ("tt2", 1, None, None, True),
            ("tt2", 2, "JP", "ja", None),
            ("tt3", 1, "US", "en", False),
            ("tt3", 2, "FR", None, False),
            ("tt4", 1, None, None, True),
            ("tt5", 1, "DE", "de", False),
            ("tt9", 1, "BR", "pt", False),
        ),
    }


# Deliberately malformed synthetic lines that cover every file rejection reason.
EDGE_CASE_FILES = {
    "basics-1": [
        r"tt1|movie|A\tb|\\N|0|+01994|\N|090|Drama,",
        r"tt2|movie||\N|True|-15|\N|\N|\N",
        r"tt3|movie|x|x|f|1|2|-3|",
    ],
    "basics-2": [
        r"tt4|movie|x|x|0| 1980 |\N|90|Drama",
        r"tt5|movie|x|x|0|1981|\N|90|Drama",
        r"tt1|short|x|x|0|1|1|1|x",
    ],
    "basics-3": [
        r"tt5|movie|again|x|0|1981|\N|90|Drama",
        r"\N|movie|x|x|0|1|1|1|x",
        r"tt6|movie|x|x|2|x|\N|1.5|x",
    ],
    "ratings-1": [
        "tt1|7.25|+10",
        r"tt2|\N|-0",
        "tt7|12345678901234567890.123456789012345678|2147483647",
    ],
    "ratings-2": [
        "tt3|7.|1",
        "tt4|1|2147483648",
        "",
        "tconst|averageRating|numVotes",
        "tt5|1|1|",
    ],
    "akas-1": [
        r'tt1|1|"open|US|en|\N|\N|F',
        r"tt1|2|a\nb\q|US|en|\N|x\|\N",
        r"\N|\N|||||\N|1",
        r"tt2|1|x|JP|ja|||0",
    ],
    "akas-2": [
        "tt1|3|x|FR|fr|||0",
        "tt1|٣|x|FR|fr|||0",
        "tt1|4|x|FR|fr|||yes",
        "tt1||x|FR|fr|||",
    ],
    "crew-1": ["ignored"],
}
EDGE_CASE_NAMES = (
    None,
    "",
    " ",
    "Éclair",
    " éCLAIR ",
    "e\u0301clair",
    "\\N",
    "a\tb\n🎬",
    "x" * 3000,
)
EDGE_CASE_GENRES = (
    None,
    "",
    "\\N",
    "Unknown",
    "Drama,",
    "Drama, Comedy",
    "drama",
    "Action,Action",
    "Sci-Fi,\\N",
)
EDGE_CASE_CODES = (None, "\\N", "UNK", "Unknown", "")


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, sentinels, padding, duplicates, ties and a hot title key on a third of the rows."""
    random = Random(seed)

    def pick(*values):
        return random.choice(values)

    def pick_title_id():
        return "tt7" if random.random() < 1 / 3 else f"tt{random.randrange(330)}"

    def pick_name():
        return pick(*EDGE_CASE_NAMES, *map(str, range(150)))

    def make_basics():
        return {
            "titletype": pick(*["movie"] * 12, "Movie", "movie ", "short", None),
            "primarytitle": pick_name(),
            "originaltitle": pick_name(),
            "isadult": pick(None, True, False),
            "startyear": pick(
                None, -15, -1, 0, 1979, 1980, 1981, 1984, 1994, 1994, 2029, 2030, 20114
            ),
            "runtimeminutes": pick(None, -5, 0, 80, 90, 100, 120, 43200),
            "genres": pick(
                *EDGE_CASE_GENRES,
                "Drama",
                "Comedy,Animation",
                "Comedy",
                "region_name,a.b`c",
            ),
        }

    def make_version():
        return {
            "titleid": pick(None, "", "TT7", *(pick_title_id() for _ in range(30))),
            "ordering": pick(None, 1, 2, 3),
            "title": pick_name(),
            "region": pick(
                *EDGE_CASE_CODES,
                "us",
                "US ",
                "US",
                "US",
                "JP",
                "FR",
                "BR",
                "DE",
                "ÄÖ",
                "Ａ",
                "🎬",
            ),
            "language": pick(*EDGE_CASE_CODES, "en", "fr", "fr"),
            "isoriginaltitle": pick(None, True, False, False),
        }

    def pick_rating():
        return pick(None, "0", "1", "6.049", "7.25", "7.3", "9.95", "10", "55")

    def pick_votes():
        return pick(
            None,
            -1,
            0,
            5,
            5,
            70_000,
            2**31 - 1,
            *(random.randrange(3000) for _ in range(5)),
        )

    def pick_hour():
        return pick(24 * random.randrange(30), random.randrange(720))

    def make_shuffled_ids(count):
        return random.sample(range(count), count)

    def add_jitter_and_duplicates(messages):
        for message in messages:
            message["received_at"] += timedelta(hours=pick(-1, 0, 0, 48, 49, 400))
        return messages + random.choices(messages, k=len(messages) // 5)

    versions = [make_version() for _ in range(1800)]
    change_types = ("upsert", "upsert", "upsert", "delete", "DELETE", "review")
    title_states = [make_basics() for _ in range(4)]
    redirects = [(f"tt{n}", f"tt{n + 1}") for n in range(300, 319)]
    redirects += [("tt319", "tt7"), ("tt1", "tt2"), ("tt329", "gone")]
    redirects += [
        ("tt320", "tt320"),
        ("tt321", "tt322"),
        ("tt322", "tt323"),
        ("tt323", "tt321"),
        ("tt324", "tt321"),
    ]
    members = [("region", code) for code in ("US", "JP", "Unknown", "zz", None)]
    members += [
        ("language", "fr"),
        ("language", ""),
        ("genre", "Drama"),
        ("genre", "Lone"),
    ]
    members += [("time", "1994"), ("time", "1777"), ("Time", "0"), (None, "US")]
    hot_key_film = {
        "titletype": "movie",
        "originaltitle": "Éclair",
        "startyear": 1994,
        "genres": "Drama,Comedy",
    }
    return {
        "title_basics": [
            *({"tconst": f"tt{n}", **make_basics()} for n in range(300) if n != 7),
            {"tconst": "tt7", **hot_key_film},
            {
                "tconst": "tt999",
                "titletype": "movie",
                "startyear": 1777,
                "genres": "Lone",
            },
        ],
        "title_akas": versions + random.choices(versions, k=200),
        "title_ratings": [
            make_rating_reading(0, f"tt{n}", 0, pick_rating(), pick_votes())
            for n in range(310)
            if n % 5
        ],
        "akas_feed": add_jitter_and_duplicates(
            [make_event(n, at=pick_hour(), **make_version()) for n in range(900)]
            + [make_event(900, "tt7", 5, "NEW")]
        ),
        "ratings_feed": add_jitter_and_duplicates(
            [
                make_rating_reading(
                    n, pick_title_id(), pick_hour(), pick_rating(), pick_votes()
                )
                for n in make_shuffled_ids(900)
            ]
        ),
        "basics_changes": add_jitter_and_duplicates(
            [
                make_change_event(
                    n,
                    pick(None, *[pick_title_id()] * 9),
                    pick_hour(),
                    pick(*change_types),
                    **pick(*title_states),
                )
                for n in make_shuffled_ids(500)
            ]
        ),
        "title_redirects": make_records("old_tconst new_tconst", *redirects),
        "member_requests": make_records(
            "request_id dim_name member_code request_type new_id",
            *(
                (
                    n,
                    *pick(*members),
                    pick("delete", "rekey", "other"),
                    pick(None, -1, 2, 700, 5_000_000_000 + n),
                )
                for n in range(90)
            ),
        ),
        "dump_lines": delivery(EDGE_CASE_FILES),
    }
