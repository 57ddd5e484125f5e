"""Edge-case rows for every input table. All names, IDs and malformed strings are synthetic."""

from __future__ import annotations

from datetime import datetime, timezone


def at(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


LONG_TITLE = " / ".join(f"Part {number} of the Long Night" for number in range(12))
LONG_WRITER_LIST = "; ".join(
    f"Member{number} Ensemble{number * 7}" for number in range(14)
)

SONGS = [
    (900001, ' \t"Blue Moon"\n', "Ada Abbott", None, at(2024, 3, 1)),
    (900001, ' \t"Blue Moon"\n', "Ada Abbott", None, at(2024, 3, 1)),
    (900001, "Blue Moon", "Uma Engel", None, None),
    (99999, "blue moon |", "ADA ABBOTT", None, at(2024, 12, 1)),
    (900002, "Blue Moon", "Abbott, Ada", None, at(2024, 12, 9)),
    (900003, "Blue Moon", " unknown ", None, None),
    (900004, "Glue Moon", "Ada Abbott Unknown Writer (999990)", None, None),
    (900005, "Glue Mood 2", "Ada Abbott", None, None),
    (900006, "--|", "Ada Abbott", None, None),
    (900007, None, None, None, None),
    (900008, '"', "???", None, None),
    (900009, "Null", "NA", None, None),
    (900010, "Go", "Boris Bianchi & Boris Bianchi / Unknown", None, None),
    (900011, "Straße\r", "Zoë Ørsted", None, None),
    (900012, "Café (Live) [Mix\n2]", "Мария Иванова", None, None),
    (900013, LONG_TITLE, LONG_WRITER_LIST, None, None),
    (900014, "Edge", "ABCDEFGHIJKLM", None, None),
    (900015, "Edge", "ABCDEFGHI", None, None),
    (-7, "Why? 🎵\xa0", "Hiro? Haddad", None, None),
]

CUSTOM_SONGS = [
    ("007", "Blue - Moon", "Ada Abbott"),
    ("", "Blue Moon", "Ada Abbott"),
    ("7", "Blue Moons", "Abbott Ada"),
    (None, "Up", "Boris Bianchi"),
    ("", "Don't\tGo", "Unknown"),
    ("c:1", "Blue Moon", "Unknown Writer (999990)"),
    ("c:2", "Blue Moon", "Unknown Writers"),
    ("c:3", "Café", "ÉUnknown Writer_ / Unknown\tWriter"),
    ("c:4", LONG_TITLE, LONG_WRITER_LIST),
    (None, None, None),
]

ASSETS = [
    (900001, "B2", "Blue Moon", "Abbott, Ada", at(2024, 1, 1, 23)),
    (900002, "B10", "BLUE MOON\n", "abbott, ada??", at(2024, 1, 2)),
    (900003, "B10", "Blue Moon", "Ada Bbott / Uma Engel", None),
    (900004, "", "Blue Moon", "Ada Abbott", None),
    (900005, None, "Blue Moon", "Ada Abbott", at(1969, 12, 31, 23)),
    (900006, "B3", "Blue Moon", "???", None),
    (900007, "B4", "Blue Moon", None, None),
    (900008, "900001", "Blue Moon", "Uma Engel", None),
    (900009, " song:1", "Moon Blue", "Ada Abbott", None),
    (900010, "B5", "Bleu Moon", "Unknown Writer (999990)", None),
    (900011, "B6", "NULL", "na", None),
    (900012, "B7", "Go", 'Bianchi, "Boris": \\ \r', None),
    (900013, "B8", "STRASSE\r", "Zo Rsted", None),
    (900014, "B9", "Café", "Мария Иванова", None),
    (900015, "C1", LONG_TITLE, LONG_WRITER_LIST.replace("Member3", "Membre3"), None),
    (900016, "C2", LONG_TITLE.replace("Night", "Knight"), LONG_WRITER_LIST, None),
    (900017, "C3", "Edge", "ABCDEFGHIJKXY", None),
    (900018, "C4", "Edge", "ABCDEFGHXY", None),
    (900019, "C5", "Why? 🎵\xa0", "Hiro Haddad", None),
    (900020, "C6", "   ", "Ada Abbott", None),
    (900021, "C7", None, None, None),
]

CHANGES = [
    (900001, "B2", "delete", None, None, at(2025, 2, 1), at(2025, 2, 1)),
    (
        900002,
        "B2",
        "upsert",
        "Blue Moon",
        "Ada Abbott",
        at(2025, 1, 1),
        at(2025, 3, 30),
    ),
    (900004, "B4", "upsert", "Blue Moon", "Ada Abbot", at(2025, 1, 5), at(2025, 1, 5)),
    (900004, "B4", "upsert", "Blue Moon", "Ada Abbot", at(2025, 1, 5), at(2025, 1, 5)),
    (900003, "B4", "delete", None, None, at(2025, 1, 5), at(2025, 3, 5)),
    (900005, "B6", "delete", "Null", "NA", at(2025, 1, 2), at(2025, 1, 2)),
    (900006, "B7", "delete", None, None, at(2025, 1, 2), at(2025, 1, 2)),
    (900007, "B7", "upsert", "Go", "Boris Bianchi", at(2025, 3, 20), at(2025, 3, 20)),
    (900008, "C3", "upsert", "Edge", "ABCDEFGHIJKLM", at(2025, 2, 9), at(2025, 2, 9)),
    (900009, "C5", "upsert", None, None, at(2025, 2, 9), at(2025, 2, 9)),
    (900010, "D1", "delete", None, None, at(2025, 2, 9), at(2025, 2, 9)),
    (900011, "B10", "DELETE", None, None, at(2025, 2, 9), at(2025, 2, 9)),
    (900012, "B10", None, None, None, at(2025, 2, 9), at(2025, 2, 9)),
    (900013, "", "upsert", "Go", "Boris Bianchi", at(2025, 2, 9), at(2025, 2, 9)),
    (900014, None, "upsert", "Go", "Boris Bianchi", at(2025, 2, 9), at(2025, 2, 9)),
]

REVIEWS = [
    (
        900001,
        99999,
        "B10",
        "Blue Moon",
        "ABCDEFGH",
        "",
        "ABCDEXYZ",
        True,
        at(2025, 1, 9),
    ),
    (900002, 99999, "B10", "Café", "???", "Cafe", "???", False, at(2025, 1, 9)),
    (900003, 99999, "B10", None, None, None, "Ada", None, at(2025, 3, 1)),
    (900004, 5, "nowhere", "🎵", "", "🔥🎵", "Ada", True, at(2025, 3, 2)),
    (
        900005,
        900013,
        "C1",
        LONG_TITLE,
        LONG_WRITER_LIST,
        LONG_TITLE[::-1],
        LONG_WRITER_LIST[::-1],
        False,
        at(2025, 2, 2),
    ),
]


def _build_file_records(*files: list[str | None]) -> list[tuple[int, int, str]]:
    """Build (file_id, record_no, text) rows. A None entry leaves a gap in the record numbers."""
    return [
        (file_id, record_no, text)
        for file_id, records in enumerate(files, start=901)
        for record_no, text in enumerate(records)
        if text is not None
    ]


CATALOG_RECORDS = _build_file_records(
    [
        'Title,"ISWC",Title,COMPOSER,Title',
        '007,,"Blue, ""Moon""",Ada Abbott,2147483648',
        '10,"","Blue, ""Moon""",Ada Abbott,+5',
        ',T1,Say "Go", NA ,-0',
        '9,T2,"two\nlines",,',
        "",
        '1,T3,"open,x,1',
        '1,T3,"closed"early,x,1',
        "1,2,3",
        "8,T4,--|,x,1",
    ],
    ["id,Title,COMPOSER,Year,ISWC", "1,a,b,c,d"],
    ["id,Title,Title,ISWC", "1,a,b,c"],
    ['"id,Title,COMPOSER,ISWC', "1,a,b,c"],
    [None, "1,a,b,c"],
    [",Title,COMPOSER,ISWC"],
    ["id,Title,COMPOSER,ISWC,,", '99999999999999999999,1.,.5,1e5,"1\n",-1.5E+3'],
)

ASSET_RECORDS = _build_file_records(
    [
        "title:writers:x:title:asset_id",
        '0:"Abbott, Ada":1:"Blue, Moon":E1',
        '1:N/A::Say Go:"NULL"',
        "2: NA::Null:E2",
        "3:Ada::Go:",
        '4:::"two\nlines":E3',
        "::::",
    ],
    [":asset_id:title:writers:title", "0:a:b:c:d"],
    [":asset_id:Title:writers", "0:a:b:c"],
    ["", ""],
)

ODD_ROWS = {
    "song_catalog": SONGS,
    "custom_catalog": CUSTOM_SONGS,
    "asset_export": ASSETS,
    "asset_changes": CHANGES,
    "pair_reviews": REVIEWS,
    "catalog_csv": CATALOG_RECORDS,
    "asset_csv": ASSET_RECORDS,
}
