"""Generate small random edge-case tables that satisfy only their unique key constraints.

Values are sampled from short lists, so ties, duplicates and boundary values are common, and the
data is skewed toward the first value of each list. All names, addresses and malformed strings are
synthetic.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta

# Midnight on a Monday, a daylight-saving gap and overlap, and the jobs' default cutoff dates.
BASE_TIMESTAMPS = [
    datetime(2015, 10, 5),
    datetime(2015, 3, 8, 2, 30),
    datetime(2015, 11, 1, 1, 30),
    datetime(2015, 10, 1),
    datetime(2015, 7, 1),
    datetime(2015, 1, 1),
    datetime(2014, 1, 1),
    datetime(2013, 6, 15, 23),
]
TIME_SHIFTS_SECONDS = [
    0,
    0,
    -1,
    1,
    3600,
    7200,
    7201,
    14400,
    86400,
    86401,
    -86400,
    30 * 86400,
]
UTC_OFFSETS_SECONDS = [0, 3600, 19800, -12600, -1800, 43200, 50400, -43200]
CHANGE_IDS = [f"I{number:040x}" for number in range(10, 16)]
TEXTS = [
    "Fix the parser",
    "",
    "   three spaces, then a message that runs well past thirty characters",
    '\ttab, "quotes", back\\slash and\r\nCRLF',
    "naïve ÉTAPE правка 修正中 🧪🧪 \x1b[0m end",
    "null",
    "a1b2 x_y 2015 FIX fix",
]
MESSAGES = [
    *TEXTS,
    f"Merge\n\nChange-Id: {CHANGE_IDS[0]}",
    f"Two\n\nChange-Id: {CHANGE_IDS[1]}\r\nChange-Id: {CHANGE_IDS[2]} \t\r\n",
    f"See Change-Id: {CHANGE_IDS[3]}",
    f"Old Mac\rChange-Id: {CHANGE_IDS[4]}",
    f"Change-Id: {CHANGE_IDS[5].upper()}",
    f"Change-Id: I{'f' * 40}\n",
]
EVENTS = [
    ("Code-Review", "2"),
    *(("Code-Review", value) for value in ("-2", "-1", "1", "+1", "0")),
    *(("Verified", value) for value in ("1", "1", "-1", "-1")),
    *(
        ("status", value)
        for value in ("UPLOADED", "UPLOADED", "MERGED", "ABANDONED", "merged")
    ),
    ("status", "MERGED"),
    ("Upload", ""),
    ("upload", ""),
    ("Workflow", "1"),
    ("topic", TEXTS[3]),
]
PATCHSETS = [
    "1",
    "2",
    "2",
    "10",
    "",
    "01",
    "1.0",
    "1abc",
    " 2 ",
    "+2",
    "63",
    "64",
    "9999999999",
]
COMMUNITIES = ["Alpha", "Beta", "alpha", "a/b=c d", "2015"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_value(values: Sequence, null_rate: float = 0.05) -> object:
        if rng.random() < null_rate:
            return None
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_timestamp() -> datetime | None:
        base = sample_value(BASE_TIMESTAMPS)
        return base and base + timedelta(seconds=rng.choice(TIME_SHIFTS_SECONDS))

    def generate_rows(count: int, **columns) -> list[dict]:
        def generate_value(spec: object, row_number: int) -> object:
            return spec(row_number) if callable(spec) else sample_value(spec)

        return [
            {name: generate_value(c, n) for name, c in columns.items()}
            for n in range(1, count + 1)
        ]

    def sequential_id(row_number: int) -> int:
        return row_number

    def sample_row_timestamp(_row_number: int) -> datetime | None:
        return sample_timestamp()

    uuids = [f"{number * 2654435761 % 2**32:08x}" for number in range(1, 17)]
    account_ids = range(1, 27)
    uris = [f"git/{number}" for number in range(1, 9)]
    orgs = [
        (3, "Three"),
        (0, "Unknown"),
        (1, "One"),
        (2, "Two"),
        (2, "Deux"),
        (4, None),
        (None, "X"),
    ]

    enrollments = [
        {
            "uuid": uuids[0] if i < 80 else rng.choice([*uuids[1:11], "stranger"]),
            **dict(
                zip(
                    ("organization_id", "organization_name"),
                    rng.choice(orgs),
                    strict=True,
                )
            ),
            "start_date": sample_timestamp()
            or (None if i % 3 or i < 80 else datetime(1900, 1, 1)),
            "end_date": sample_timestamp() if i % 2 or i < 80 else datetime(2100, 1, 1),
        }
        for i in range(110)
    ]
    for row in enrollments[:80]:
        row["start_date"] = row["start_date"] or BASE_TIMESTAMPS[0]
        row["end_date"] = row["start_date"] + timedelta(
            seconds=rng.choice(TIME_SHIFTS_SECONDS)
        )

    changes = generate_rows(
        1500,
        id=sequential_id,
        issue_id=range(1, 66),
        old_value=PATCHSETS,
        changed_by=account_ids,
        changed_on=sample_row_timestamp,
    )
    for row in changes:
        field, new_value = rng.choice(EVENTS)
        row.update(field=sample_value([field]), new_value=sample_value([new_value]))
    changes += [
        {**sample_value(changes, null_rate=0), "id": 2000 + i} for i in range(200)
    ]

    tables = {
        "scmlog": generate_rows(
            600,
            id=sequential_id,
            rev=[f"hash{number}" for number in range(400)] + ["", "HASH0"],
            author_id=account_ids,
            repository_id=range(1, 13),
            author_date=lambda n: (
                sample_timestamp() if n % 40 else datetime(1969, 12, 31, 23, 59, 59)
            ),
            author_date_tz=UTC_OFFSETS_SECONDS,
            commit_date=sample_row_timestamp,
            commit_date_tz=UTC_OFFSETS_SECONDS,
            message=MESSAGES,
        ),
        "actions": [
            *generate_rows(
                1800,
                commit_id=range(1, 620),
                branch_id=range(1, 9),
                file_id=range(1, 40),
            ),
            *(
                {"commit_id": commit_id, "branch_id": 1, "file_id": file_id}
                for commit_id in range(1, 13)
                for file_id in range(100, 108)
                if rng.random() < 0.65
            ),
        ],
        "branches": [
            {"id": branch_id, "name": name}
            for branch_id, name in enumerate(
                ["master", "Master", "master ", None, "stable/é", "master", ""], start=1
            )
        ],
        "commits_lines": generate_rows(
            550, commit_id=lambda n: n + 60, added=[0, 5, 2**40], removed=[0, 1, 7]
        ),
        "repositories": generate_rows(
            10,
            id=sequential_id,
            name=TEXTS,
            uri=uris,
            type=["git", "git", "git", "Git", "svn"],
            community=lambda n: COMMUNITIES[n % len(COMMUNITIES)],
        ),
        "project_repositories": generate_rows(
            20,
            project_id=[5, 1, 2, 3, 4, 0],
            project_name=["b", "a", "B"],
            data_source=["scm", "scr", "SCM"],
            repository_name=[*uris, "git/1/"],
        ),
        "people_uidentities": [
            {
                "people_id": account_id,
                "family": family,
                "uuid": uuids[(account_id - 1) * step % 16],
            }
            for family, step in (("scm", 1), ("scr", 3))
            for account_id in account_ids[:-2]
        ],
        "uidentities": generate_rows(
            15,
            uuid=lambda n: uuids[n - 1],
            name=[
                "root",
                "Ann Émile",
                " ann éMILE ",
                "Ann Emile",
                "",
                "Bo Ek",
                "a@b c",
                TEXTS[3],
            ],
            email=[
                "nobody",
                "ann@one.example",
                "ANN@One.example ",
                "bo@two.example",
                "a@b c",
                "",
            ],
            is_bot=lambda n: (
                0 if n == 1 else sample_value([0, 0, 1, 2], null_rate=0.15)
            ),
        ),
        "enrollments": enrollments + enrollments[75:90],
        "issues": generate_rows(
            60,
            id=sequential_id,
            issue=[str(number) for number in range(1, 70)],
            summary=TEXTS,
            submitted_by=account_ids,
            status=["MERGED", "ABANDONED", "NEW", "merged"],
            tracker_id=range(1, 6),
            branch=["master", "stable/a", "stable/", "Stable/a"],
            url=["https://review.example/1", ""],
            change_id=CHANGE_IDS,
            project=["core", "Core", "docs", ""],
        ),
        "review_changes": changes,
        "trackers": [
            {"id": 1, "retrieved_on": datetime(2015, 12, 7), "community": "Alpha"},
            {
                "id": 2,
                "retrieved_on": datetime(2015, 3, 8, 2, 30),
                "community": "alpha",
            },
            {"id": 3, "retrieved_on": None, "community": "Reviews only"},
            {"id": 4, "retrieved_on": datetime(2013, 1, 1), "community": "Alpha"},
        ],
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables


def simulate_recrawl(tables: dict[str, list[dict]], seed: int) -> dict[str, list[dict]]:
    """Copy each table, dropping a few rows and updating a few with values from other rows."""
    rng = random.Random(seed)
    key_columns = {"id", "people_id", "family", "community"}
    unique_keys = {"commits_lines": {"commit_id"}, "uidentities": {"uuid"}}

    def perturb_rows(name: str, rows: list[dict]) -> list[dict]:
        num_changes = len(rows) // 150 + 1
        rows = [dict(row) for row in rng.sample(rows, len(rows) - num_changes)]
        for row in rows[:num_changes]:
            for column in sorted(
                row.keys() - key_columns - unique_keys.get(name, set())
            ):
                row[column] = rng.choice([row, rng.choice(rows)]).get(column)
        return rows

    return {name: perturb_rows(name, rows) for name, rows in tables.items()}
