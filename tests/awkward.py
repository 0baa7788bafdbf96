"""Generators for edge-case input tables. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta, timezone

TITLES = [
    "Harbor",
    "harbor",
    " Harbor",
    "Harbor ",
    "Café",
    "Cafe\u0301",
    "NA",
    "null",
    "0417",
    "",
    "Ebb, Flow",
    'The "Deep"',
    "back\\slash\\",
    "two\nlines",
    "cr\rand\r\nlf",
    "nul\0byte, too",
    "Quarry's",
    "\U0001f3ac",
    "\uff5e",
    "\U0001f3ac" * 255,
]
NUMBERS = [
    None,
    "",
    "S01E02",
    "xS3E14y",
    "S1E2S3E4",
    "s1e2",
    "1.10",
    "1.1",
    "001.020",
    " 1.2",
    "1.2\n",
    "12",
    "1.",
    "1e3",
    "-1",
    "\u0661.\u0662",
    "S99999999999999999999E7",
    "12345.67890",
    "special",
]
YEARS = [None, None, 1900, 1990, 2000, 2001, 2001, 2004, 2005, 2010, 2011, 2099, 0, -5]
SPACES = [
    " ",
    "\t",
    "\t\t",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
    "\x1c",
    "\x1f",
    "\x0b",
    "\u200b",
    "",
]


def generate_listing_line(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(
            [
                "",
                " \t",
                "CRC: 0x0",
                " Copyright",
                "copyright",
                "http://",
                "MOVIES LIST",
                "==",
                "-",
                '"',
            ]
        )
    title = rng.choice(
        [
            *TITLES[:9],
            'A" (1999) {B',
            "x" * 256,
            "a {b} (2000)",
            "line\nbreak",
            " ",
            "$1\\",
        ]
    )
    episode_title = rng.choice(
        [
            "Pilot",
            "Pilot",
            " Ebb ",
            "a (#9.9) b",
            "x}",
            "{y",
            "",
            " ",
            "\U0001f3ac\u2028z",
        ]
    )
    episode_number = rng.choice(
        ["1.1", "1.10", "01.1", "2.3", "12345.67890", "9" * 20 + ".4", "7", "\u0661.2"]
    )
    spaces = [rng.choice(SPACES) if rng.random() < 0.3 else " " for _ in range(6)]
    episode = f"{spaces[0]}{{{episode_title}{spaces[1]}(#{episode_number})}}"
    episode_part = rng.choice(
        ["", f"{spaces[0]}{{}}", f"{spaces[0]}{{(2004-05-06)}}", *[episode] * 6]
    )
    episode_part += rng.choice(["", "", "", " {{SUSPENDED}}"])
    year = rng.choice(["2001", "2001", "1998", "0007", "2010", "2001/I", "????"])
    trailing_year = rng.choice(
        ["2001", "2003", "1990", "2020", "2001-????", "2001-2005", "????", "", "20011"]
    )
    quote = rng.choice(['"'] * 9 + [""])
    return f"{spaces[2]}{quote}{title}{quote}{spaces[3]}({year}){episode_part}{spaces[4]}{trailing_year}{spaces[5]}"


def generate_listing_file(rng: random.Random) -> bytes:
    charsets = rng.choice(
        [
            ["ascii"],
            ["latin-1"],
            ["utf-8"],
            ["utf-8", "utf-8", "latin-1"],
            ["utf-8", "latin-1"],
        ]
    )
    line_endings = rng.choice(
        [[b"\n"], [b"\r\n"], [b"\r"], [b"\n", b"\r", b"\r\n", b"\n\r"]]
    )
    corrupt_bytes = rng.choice(
        [
            [b""],
            [b""] * 8
            + [b"\xe2\x82", b"\xed\xa0\x80", b"\xf0\x9f", b"\xc0\xaf", b"\xef\xbb\xbf"],
        ]
    )
    content = rng.choice([b"", b"", b"", b"\xef\xbb\xbf"])
    for _ in range(rng.choice([0, 1, 2, 5, 40])):
        line = generate_listing_line(rng).encode(rng.choice(charsets), "ignore")
        content += (
            line[:4] + rng.choice(corrupt_bytes) + line[4:] + rng.choice(line_endings)
        )
    return content[:-1] if rng.random() < 0.3 else content


def _generate_delivery(rng: random.Random) -> list[tuple[str, str]]:
    titles = [
        "Harbor",
        "NA",
        '"Ebb, ""Flow"""',
        "back\\",
        '"\\"',
        " padded ",
        '""""',
        "1.10",
        '"two\nlines"',
    ]
    id_prefixes = ["", "+", "00"]
    years = ["2001", "", "-1"]
    movie_ids = ["0", "1", "2", ""]
    movies = [
        f"{rng.choice(id_prefixes)}{n},{rng.choice(titles)},{rng.choice(years)},"
        for n in range(3)
    ]
    episodes = [
        f'"{n}",{rng.choice(movie_ids)},{rng.choice(titles)},1.10,""'
        for n in range(rng.randrange(5))
    ]
    invalid_movies = [
        "1,Twin,,",
        ",No id,,",
        '7,"",,',
        f"7,{'x' * 256},,",
        "7,Year,MMI,",
        "7,Big,2147483648,",
        "7,Few,",
    ]
    invalid_movies += [
        '7,a"b,,',
        '7,"a"b,,',
        '7,"open,,',
        " 7,Space,,",
        "7.0,Dot,,",
        "7,Many,,,",
        " ",
        '7, "a",,',
    ]
    invalid_episodes = [
        "0,1,Twin,,",
        ",1,,,",
        "9,77,Lost,,",
        "9,1,,12345678901,",
        "9223372036854775808,1,,,",
        "-,1,,,",
    ]
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        records, invalid_records = rng.choice(
            [(movies, invalid_movies), (episodes, invalid_episodes)]
        )
        records += [rng.choice(invalid_records)] * rng.choice([1, 1, 2])
    files = {
        "movies.csv": ["movie_id,title,release_year,additional_info", *movies, ""],
        "episodes.csv": [
            "episode_id,movie_id,episode_title,episode_number,release_year"
        ]
        * 2
        + episodes,
        "Movies.csv": ["stray"],
    }
    return [
        (name, line)
        for name, lines in files.items()
        if rng.random() < 0.93
        for line in lines
    ]


def _generate_staged_rows(rng: random.Random, count: int, row_factory) -> list[tuple]:
    def make_timestamp():
        offset = timedelta(
            hours=rng.randrange(0, 120, 8), microseconds=-rng.randrange(2)
        )
        return datetime(2025, 3, 1, tzinfo=timezone.utc) + offset

    rows = [(7 * n - 50, *row_factory(), make_timestamp()) for n in range(count)]
    rows += rng.choices(rows, k=count // 5) + [rows[count // 2]] * (count // 2)
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables except the models.

    The data is skewed: one movie, one title and one group of duplicates each account for about a third of the rows.
    """
    rng = random.Random(seed)
    movie_ids = [-3, 0, *range(1, 60, 2), 2**53 + 1]

    def make_movie(movie_id, titles):
        title = rng.choice([*titles, *["Harbor"] * 9])
        return movie_id, title, rng.choice(YEARS), rng.choice([None, "", "2001-????"])

    def make_staged_movie():
        return make_movie(
            rng.choice([None, *range(0, 80, 3), 1]),
            [*TITLES, None, "x" * 256, None, None],
        )

    def make_staged_episode():
        unchanged = rng.choice(episodes)
        changed = make_episode(rng.choice([None, *range(0, 400, 3)]))
        return rng.choice([unchanged, changed, changed, changed])

    def make_episode(episode_id):
        movie_id = rng.choice(
            [1, 1, 1, None, 999, *rng.sample(movie_ids[:20], 3), rng.randrange(80)]
        )
        title = rng.choice(
            [
                None,
                "Pilot",
                "Pilot",
                rng.choice(TITLES),
                rng.choice(TITLES),
                f"Only {rng.random()}",
            ]
        )
        return episode_id, movie_id, title, rng.choice(NUMBERS), rng.choice(YEARS)

    def make_feature_row(episode_id):
        def maybe_null(value):
            return None if rng.random() < 0.05 else value

        x1, x2 = rng.gauss(0, 1), rng.gauss(0, 1)
        numbers = [text for text in NUMBERS if text != "12345.67890"]
        age = max(round(6 * (x1 - x2)) / 2, 0.0)
        rest = (
            maybe_null(x2),
            rng.choice([-1.0, 0.0, 0.1]),
            0.3,
            age,
            maybe_null(rng.random()),
            rng.random(),
        )
        return (
            episode_id,
            maybe_null(rng.choice([1, 2, rng.randrange(30)])),
            maybe_null(x1),
            rng.choice(numbers),
            *rest,
        )

    episodes = [
        make_episode(episode_id) for episode_id in rng.sample(range(-20, 900), 300)
    ]
    delivery_lines = [
        (number - 5, *line) for number in range(150) for line in _generate_delivery(rng)
    ]
    line_numbers = rng.sample(range(-(10**15), 10**15), 1500)
    return {
        "listing_files": [
            (key, f"{key}.list", generate_listing_file(rng))
            for key in rng.sample(range(-9, 999), 90)
        ],
        "listing_lines": [
            (line_no, rng.choice(["a", "A", "a ", ""]), generate_listing_line(rng))
            for line_no in line_numbers
        ],
        "csv_lines": [(line_id, *line) for line_id, line in enumerate(delivery_lines)],
        "movies": [make_movie(movie_id, TITLES) for movie_id in movie_ids],
        "episodes": episodes,
        "staged_movies": _generate_staged_rows(rng, 90, make_staged_movie),
        "staged_episodes": _generate_staged_rows(rng, 240, make_staged_episode),
        "feature_rows": [
            make_feature_row(episode_id)
            for episode_id in rng.sample(range(-50, 5000), 400)
        ],
    }
