"""Small input tables of edge-case rows. All data, including malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")

PLAYERS = [*range(24), -7, 2**40, 50_000_003]
GAMES = [*range(14), 90, -1, 2**35]
SAVINGS = [0.0, 0.0, 20.0, 999.99, 1000.0, 1500.0, 80_000.0, -50.0, NAN, INF, None]
# Two players absent from all other tables: 99 pays in some games and 98 in none.
COLD_START_PLAYS = [
    (player * 10_000 + game, player, game, 1, 400.0 * game * (player - 98), None)
    for player in (98, 99)
    for game in (1, 3, 6, 9001)
]

EDGE_CASE_SAVING_LINES = [
    "pub_id,game_id,saving",
    "",
    "   ",
    ",,",
    "5",
    "5,7,",
    "5,7,,web",
    '1,"3",999.99',
    '1,""0"03,1e3',
    "+2,90, 1200 ",
    "2,4,.5,more,fields",
    "2,5,1250.D",
    "3,90,NaN",
    "3,4,-NaN",
    "3,5,+Infinity",
    "3,6,nan",
    "3,7,inf",
    "3,8,0x1p10",
    '4,90,"1500"',
    "4,1,１５００",
    "４,1,1500",
    "4,2,1500\t,",
    "4,3,1500," + "long remark, " * 2000,
    "guest,90,5",
    '"6",90,5',
    "6, 90,5",
    "6.0,90,5",
    "2147483648,90,5",
    "-2147483648,2147483647,5000",
    "50000003,3,2000",
    "1::90::5::978300760",
]
EDGE_CASE_ACTIVITY_LINES = [
    "7,1,2,3",
    "7,1,2,3 ",
    "1,2,3,4,,",
    "1,2,3",
    "1,2,3,4,5",
    "1,2,,4",
    '1,"2",3,4',
    "1,2,3,4.0",
    "1,2,3,2147483648",
    "-1,+2,003,-4",
    "",
]
EDGE_CASE_WIDE_LINES = [
    "pub_id,game_id,gender,theme,style,community,type1,type2,mobile,saving",
    '1,"2", f ,雲海,ink,solo,,,1,1000,,',
    '1,2,F,"ships, storms",ink,solo,idle,,1,1000',
    "x,2,F,sea,ink,solo,idle,,1,1000",
    "1,2,F,sea,ink,solo,idle,,1,NaN",
    "1,2,F,sea,ink,solo,idle,,1,",
    "",
]
EDGE_CASE_STAR_LINES = [
    "1::2:: 3.5 ",
    "1::2::3::x::y",
    "1::2::3:",
    "1::2:::3",
    "1::2::NaN",
    "1::2::Infinity",
    "1::2::1e999",
    "1:: 2::3",
    "anon::2::3",
    "1,2,3",
    "1::2",
]


def build_tables() -> dict[str, list[tuple]]:
    """Return the rows of each table in random order, keyed by table name."""
    rng = random.Random(7)
    activity_lines = [
        f"{rng.randrange(12)},{rng.randrange(8)},{rng.randrange(9)},{saving}"
        for saving in rng.choices([0, 0, 70, 900], k=90)
    ]
    wide_lines = [
        f"{player},{game},{'FMf'[player % 3]},sea,ink,solo,type{game},,1,{400 * game}"
        for player in range(12)
        for game in range(6)
    ]
    star_lines = [
        f"{n % 11}::{n % 7}::{rng.randrange(1, 11) / 2}::{n}" for n in range(80)
    ]
    tables = {
        "saving_lines": _make_saving_lines(rng),
        "activity_lines": _make_line_rows(
            [*EDGE_CASE_ACTIVITY_LINES, *activity_lines, *EDGE_CASE_ACTIVITY_LINES]
        ),
        "wide_lines": _make_line_rows([*EDGE_CASE_WIDE_LINES, *wide_lines]),
        "star_lines": _make_line_rows([*EDGE_CASE_STAR_LINES, *star_lines]),
        "dataset_files": [
            ("plain", "web/train", "web/test"),
            ("same path/twice é", "web/test", "web/test"),
            ("no test", "web/train", "missing"),
            ("no training", "missing", "100%41 {odd}*"),
        ],
        "game_plays": _make_plays(rng, 160, PLAYERS[2:], GAMES[1:]),
        "holdout_plays": [
            *_make_plays(rng, 90, PLAYERS, [*GAMES, 9001]),
            *COLD_START_PLAYS,
        ],
        "model_trials": [
            (3, 1, 4, 0.125, 1.0),
            (-4, 3, 9, 0.03125, 0.5),
            (2**33, 12, 3, 0.5, 2.0),
            (8, 2, 5, 0.1, 0.1),
        ],
        "player_factors": _make_factors(rng, PLAYERS),
        "game_factors": _make_factors(rng, GAMES),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_line_rows(texts: list[str]) -> list[tuple]:
    return [
        (2**33 + 3 * n, f"file-{n // 50}.txt", text) for n, text in enumerate(texts)
    ]


def _make_saving_lines(rng: random.Random) -> list[tuple]:
    files = [
        ("web/train", "a.txt", 110),
        ("web/train", "b 007+%20é.txt", 20),
        ("web/test", "007", 30),
        ("100%41 {odd}*", "_hidden", 3),
        ("", "", 2),
    ]
    rows = []
    for input_path, file_name, n_lines in files:
        valid_lines = [
            f"{rng.randrange(20)},{rng.randrange(12)},{rng.choice([0, 300, 1000, 4000])}"
            for _ in range(n_lines)
        ]
        for text in [*EDGE_CASE_SAVING_LINES, *valid_lines, *valid_lines[:2]]:
            rows.append((2**33 + 7 * len(rows), file_name, text, input_path))
    return rows


def _make_plays(
    rng: random.Random, n_plays: int, players: list[int], games: list[int]
) -> list[tuple]:
    """Generate plays with nulls, tied timestamps and one record repeated in a third of all rows."""
    timestamps = [
        None,
        *(datetime(2024, 2, 26) + timedelta(hours=23 * n) for n in range(9)),
    ]
    rows = [
        (
            2**34 + 5 * n,
            rng.choice([*players, *players[:3] * 4, None]),
            rng.choice([*games, 90, 90, 90, None]),
            rng.choice([1, 1, 2, 5, 30, None]),
            rng.choice(SAVINGS),
            rng.choice(timestamps),
        )
        for n in range(n_plays)
    ]
    hot_key_row = (2**34 + 101, 5, 90, 3, 2500.0, timestamps[4])
    return [*rows, *rng.sample(rows, 8), *[hot_key_row] * (n_plays // 2)]


def _make_factors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate factor rows, including zero and duplicate vectors for each generated trial.

    Trial 8 has no vectors, and trial 77 has no hyperparameters.
    """
    rows = []
    for trial_id, rank in [(3, 1), (-4, 3), (2**33, 12), (77, 2)]:
        vectors = {id_: [rng.randint(-12, 16) / 16 for _ in range(rank)] for id_ in ids}
        vectors[4], vectors[6] = [0.0] * rank, vectors[7]
        for missing_id in rng.sample(ids[8:], 2):
            del vectors[missing_id]
        rows += [(trial_id, id_, vector) for id_, vector in vectors.items()]
    return rows
