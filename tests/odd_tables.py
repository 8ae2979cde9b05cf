"""Small tables drawn at random from awkward values. Everything here, the broken lines too, is made up for the tests."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from bylines.sources.schema import (
    BYLINE_COLUMN,
    CHANGE_SCHEMA,
    DUMP_SCHEMA,
    REQUIRED_COLUMNS,
)
from tests.support import FULL_SCHEMA, parse_utc, make_change, write_parquet_file

SCHEMAS = {
    "articles": FULL_SCHEMA,
    "archive_articles": FULL_SCHEMA.replace(
        "department array<string>, sentimens", "sentiments"
    ),
    "article_changes": CHANGE_SCHEMA,
    "article_dump": DUMP_SCHEMA,
    "author_docs": "_id string, score double, bio string, verified boolean, edited_at timestamp",
    "start_scores": "author string, score double",
    "trust_reviews": "review_id bigint, author string, reviewed_at timestamp, trusted boolean",
}

# The last two sort differently by code point than by UTF-16 unit.
NAMES = [
    None,
    "",
    " ",
    "Ada Berg",
    "ada berg",
    "ADA\u00a0 Berg ",
    "José",
    "Jose\u0301",
    "\uff21",
    "\U0001f600",
]
TEXTS = [
    None,
    "",
    ",",
    " ",
    ", ",
    "a ",
    " a",
    "a  b",
    "a,b",
    "a, b ,",
    "a\tb\nc",
    "a\u00a0b",
    "one two " * 300,
]
TIMES = [
    None,
    "1800-06-01 12:00",
    "1969-12-31 23:59:59.5",
    "1970-01-01 00:00",
    "2024-02-29 23:59:59.999999",
    "2024-03-01 00:00",
    "2024-03-03 23:00",
    "2024-03-04 00:00",
    "2024-03-04 01:00:00.000001",
    "2024-10-01 00:00",
]
PAGES = [f"https://herald.example/{number}" for number in range(60)]
LINKS = [
    None,
    "",
    "http://",
    "HTTP://WWW.Wire.example:80/a",
    "https://wire.example?b",
    " https://x.example",
    "/path",
]
TAGS = [None, "", "Town", "town", "Sport", "Ärzte", "ärzte"]


def make_edge_case_article(chance: random.Random, article_id: str) -> dict:
    """A third of these have the same agency, site and address."""

    def some(values: list, most: int = 3) -> list | None:
        return (
            chance.choices(values, k=chance.randint(0, most))
            if chance.random() > 0.1
            else None
        )

    def often(usual, values: list):
        return usual if chance.random() < 1 / 3 else chance.choice(values)

    def time() -> datetime | None:
        return often(
            parse_utc("2024-03-01") + timedelta(hours=chance.randrange(2000)),
            [parse_utc(time) for time in TIMES],
        )

    rare_names = [f"Writer {chance.randrange(150)}" for _ in range(4)]
    return {
        "_id": article_id,
        BYLINE_COLUMN: often(["Wire"], [some(NAMES + rare_names), some(rare_names)]),
        "text": often("two words", TEXTS),
        "published_time": time(),
        "crawl_time": time(),
        "news_site": often("herald", [None, "", "Herald", "post"]),
        "links": some(chance.choice([LINKS, PAGES, PAGES, LINKS + PAGES]), 4),
        "department": some(TAGS),
        "sentimens": chance.choice([None, 0.0, -0.0, -2.25, 0.1, 3.5]),
        "long_url": often(PAGES[0], [None] * 10 + PAGES),
        "title": chance.choice(TEXTS),
        **{
            name: some(TAGS)
            for name in ("lemmatizer", "keywords", "keywords_extracted", "entities")
        },
    }


def make_edge_case_articles(count: int = 240, seed: int = 1) -> list[dict]:
    chance = random.Random(seed)
    rows = [make_edge_case_article(chance, f"a{number}") for number in range(count)]
    rows[0][BYLINE_COLUMN] = [f"Member {number}" for number in range(15)]
    return rows


def make_edge_case_changes(
    count: int = 120, days: int = 2, seed: int = 2
) -> list[dict]:
    """Changes in no order of days, with repeats, a live ticker, and ids that were never stored."""
    chance = random.Random(seed)
    feed = []
    for change_id in range(count):
        version = make_edge_case_article(
            chance,
            chance.choice(
                ["a7", f"a{chance.randrange(300)}", f"a{chance.randrange(40)}"]
            ),
        )
        op = chance.choice(["insert", "replace", "delete"])
        feed.append(
            make_change(
                3 * change_id, op, version, f"2025-01-0{chance.randint(1, days)} 23:30"
            )
        )
    feed += chance.sample(feed, count // 5)
    return sorted(feed, key=lambda entry: entry["received_at"])


def make_edge_case_lines(count: int = 150, seed: int = 3) -> list[dict]:
    """An export in which ids repeat and about every third line is cut off or has a field of the wrong type."""
    chance = random.Random(seed)
    lines = []
    for line_id in range(count):
        document = to_export_document(
            make_edge_case_article(chance, f"d{chance.randrange(count // 2)}")
        )
        if chance.random() < 0.2:
            document[chance.choice(list(document))] = chance.choice(
                [7, "7", True, [1], {"$date": "soon"}, {}]
            )
        line = json.dumps(document, ensure_ascii=chance.random() < 0.5)
        if chance.random() < 0.15:
            line = chance.choice(
                [None, "", "null", "[]", line[:-9], f"[{line}]", f"{line} x"]
            )
        lines.append(
            {
                "line_id": line_id,
                "file_name": f"part-{line_id // 60}.json",
                "raw_json": line,
            }
        )
    return lines


def to_export_document(row: dict) -> dict:
    """An article as an export writes it."""
    fields = {name: row[name] for name in REQUIRED_COLUMNS}
    times = {
        name: {"$date": value.isoformat()}
        for name, value in fields.items()
        if isinstance(value, datetime)
    }
    return {"_id": {"$oid": row["_id"]}, **fields, **times}


def make_edge_case_tables() -> dict[str, list[dict]]:
    chance = random.Random(4)
    names = [*NAMES, "Wire", "Nobody"]
    archive = [
        make_edge_case_article(chance, f"a{number}") for number in range(200, 300)
    ]
    return {
        "articles": make_edge_case_articles(),
        "archive_articles": [
            {**row, "sentiments": row["sentimens"]} for row in archive
        ],
        "article_changes": make_edge_case_changes(),
        "article_dump": make_edge_case_lines(),
        "author_docs": [
            {
                "_id": name,
                "score": chance.choice([None, 12.5]),
                "bio": "about",
                "edited_at": parse_utc("2023-05-05"),
            }
            for name in names[1::2]
        ],
        "start_scores": [
            {
                "author": chance.choice(names),
                "score": chance.choice([None, -5.0, 4.0, 95.0, 120.0]),
            }
            for _ in range(60)
        ],
        "trust_reviews": [
            {
                "review_id": number,
                "author": chance.choice(names),
                "reviewed_at": parse_utc(chance.choice(TIMES[1:])),
                "trusted": chance.choice([None, True, False]),
            }
            for number in range(60)
        ],
    }


def write_data_dir(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """A data folder with all tables; those that are not given are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return folder
