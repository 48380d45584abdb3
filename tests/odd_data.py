"""Edge-case rows to append to the raw tables. All of them, including the corrupted text, are synthetic test data."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import INF, NAN, RAW_TABLES, movie

LARGE_ID = 2**40
DRAMA_GENRES = "[{'id': 1, 'name': 'Drama'}]"

MOVIES = [
    dict.fromkeys(movie(0)),
    movie(None, genres=DRAMA_GENRES),
    movie(82663, revenue=10**15),
    movie(500_001, genres=None),
    *[
        movie(
            500_002,
            genres=DRAMA_GENRES,
            budget="12.75",
            revenue=5,
            release_date="1999-12-31",
        )
    ]
    * 3,
    movie(500_003, title="Twin", budget="9", genres=DRAMA_GENRES),
    movie(500_003, title="Twin", budget="10", genres="[ ]"),
    movie(500_003, title="Twin", budget=None),
    movie(500_004, title="Twin"),
    movie(500_005, title="Twin", overview=""),
    movie(500_006, title="Counts", runtime=NAN, vote_count=1),
    movie(500_006, title="Counts", runtime=90.0, vote_count=2),
    movie(
        500_006,
        title="Other title",
        genres="[{'id': 1, 'name': 'Drama'}, {'name': 'Drama'}, {'id': 2}]",
    ),
    movie(
        500_007,
        genres="{'id': 1, 'name': 'Not a list'}",
        belongs_to_collection="[{'name': 'Not an object'}]",
    ),
    movie(
        500_008,
        genres=DRAMA_GENRES + " and more",
        production_companies="[None]",
        production_countries="[1, 2]",
    ),
    movie(
        500_009,
        production_countries="[{'iso_3166_1': 'XX', 'name': ''}]",
        belongs_to_collection="{}",
    ),
    movie(
        500_010,
        production_countries="[{'iso_3166_1': 'XX', 'name': ''}, {'iso_3166_1': None}]",
    ),
    movie(
        500_011,
        belongs_to_collection="{'id': 7, 'name': 'All or: None, too', 'poster_path': None, 'a.b': 'c'}",
    ),
    movie(
        500_012,
        production_companies=r"""[{'name': "O'Neil \\xa0"}, {'name': 'A \'B\' "C"\xa0', 'id': None}]""",
    ),
    movie(
        500_013,
        budget="99999999999999999999",
        popularity="NaN",
        release_date="0000-01-01",
        tagline=" nan ",
    ),
    movie(
        500_014,
        budget=" -1.5e3 ",
        popularity=" 1e-06 ",
        release_date="2000-02-29",
        revenue=2**33,
    ),
    movie(
        500_015,
        budget="1e-5",
        popularity="",
        release_date="1900-02-29",
        overview='a\r\n"b",\n\n\\',
        title="\\N",
    ),
    movie(500_016, title=" ÉCOLE ", release_date="2001-01-01", imdb_id=0),
    movie(500_017, title="école", release_date="2001-01-01", imdb_id=5),
    movie(500_018, imdb_id=5),
    movie(500_019, imdb_id=0),
    movie(LARGE_ID, genres=DRAMA_GENRES, vote_average=7.5, vote_count=2**31 - 1),
    movie(-4, genres=DRAMA_GENRES, title=None),
]

RATINGS = [
    (None, None, None, None),
    *[
        (LARGE_ID + user, LARGE_ID, 4.0 + user % 3 / 2, 1_500_000_000 + user)
        for user in range(25)
    ],
    *[
        (user, 500_002, 4.5, 1_600_000_000)
        for user in (1, 2**32 + 1, -1, LARGE_ID, LARGE_ID + 1, LARGE_ID + 2)
    ],
    *[(7, 500_006, 3.0, 1_600_000_000)] * 40,
    (8, 500_006, INF, 0),
    (8, 500_006, -INF, 0),
    (900_001, None, NAN, 5),
    (9, -4, 1.0, None),
    (9, -4, 0.5, -1),
    (9, 500_003, 2.0, 0),
    (9, 500_003, 2.5, 0),
    (10, 500_003, 3.75, 253_402_300_799),
    (10, 500_003, 10.0, 253_402_300_800),
    (11, 500_013, 5.0, 2**63 - 1),
    (11, 500_014, 5.0, 1_483_228_799),
    (11, 500_015, None, 1_483_228_800),
]

DIRECTOR_CREW = "[{'id': 1, 'job': 'Director', 'name': 'Zed'}, {'id': 1, 'job': 'Director'}, {'job': 'Director'}]"
CREDITS = [
    (None, None, None),
    ("[]", "[{'id': 1, 'job': 'Director', 'name': 'Abe'}]", None),
    *[("[{'id': 5, 'name': 'Cut of", DIRECTOR_CREW, 500_002)] * 2,
    ("", DIRECTOR_CREW, LARGE_ID),
    (None, "[{'id': 2, 'job': 'director', 'name': 'Lower case'}]", 500_006),
    *[
        ('line\nbreak, "quote" 🎬', "", movie_id)
        for movie_id in (500_013, 500_014, 500_015, 600_001)
    ],
]

UPDATES = [
    (900_001, 5, movie(500_003, title="No longer a twin", genres=DRAMA_GENRES)),
    (900_002, 4, movie(500_003, title="Arrives late")),
    (900_003, 6, movie(500_002, genres=DRAMA_GENRES)),
    *[(900_004, 6, movie(500_002, genres=None))] * 2,
    (900_005, 7, movie(None, genres=DRAMA_GENRES)),
    (900_006, 7, movie(162372, genres=DRAMA_GENRES)),
    (
        900_007,
        8,
        movie(600_001, belongs_to_collection="{'new key': 1}", genres="[{'id': 3}]"),
    ),
    (900_008, 8, movie(-9, title="Counts", budget="7")),
]

FILES = {
    ("ratings", "odd name+%20.csv"): [
        "USERID,b,c,d",
        "+5,-6, 1e0 ,7",
        " 5,6.0,NaN,9223372036854775808",
    ],
    ("ratings", "ragged.csv"): [
        "userId,movieId,rating,timestamp",
        "",
        "1",
        "1,2,3,4,5",
    ],
    ("ratings", "only_header.csv"): ["userId,movieId,rating,timestamp"],
    ("keywords", "z.csv"): [
        "ID,KEYWORDS,EXTRA",
        '1,"a',
        "",
        '""b"",',
        'c"',
        '2,""',
        "#3,x",
        "\\N,\\N",
        '"4","\\"',
    ],
    ("other", "a.csv"): ["Flag,Day,Blank", "TRUE,2020-02-29,", "false,,"],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the raw tables to `target_dir` with the edge-case rows appended."""
    lines = [
        (*file_key, line)
        for file_key, file_lines in FILES.items()
        for line in file_lines
    ]
    extra_rows = {
        "movies_metadata": [row.values() for row in MOVIES],
        "ratings": RATINGS,
        "ratings_sample": [
            (9, 500_003, 2.5, None),
            (9, -4, 1.0, 3),
            (9, 1234, 1.0, 3),
            (8, 500_006, INF, 0),
        ],
        "credits": CREDITS,
        "movie_keywords": [
            (None, DRAMA_GENRES),
            (1, "[{'name': 'a'}, {'name': 'a'}, {'id': 1}]"),
            (1, "[{'name': 'a'}]"),
        ],
        "links": [
            (LARGE_ID, None, LARGE_ID),
            (500_002, 1, 500_002),
            (500_003, 1, 500_006),
            (500_006, 1, 500_006),
            (-4, 1, -4),
        ],
        "metadata_updates": [
            (update_id, datetime(2023, 1, day), *row.values())
            for update_id, day, row in UPDATES
        ],
        "csv_lines": [
            (10**9 + 20_000 * index, *line) for index, line in enumerate(lines)
        ],
    }
    for name in RAW_TABLES:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(
            [dict(zip(source_table.column_names, row)) for row in extra_rows[name]],
            source_table.schema,
        )
        pq.write_table(
            pa.concat_tables([source_table, extra_table]),
            target_dir / f"{name}.parquet",
        )
