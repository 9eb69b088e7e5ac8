"""A small forum dataset of edge cases and invalid records. All values are synthetic test data."""

import random
from datetime import datetime, timedelta

from threadmill.operators.activity import ALL_FEATURES
from threadmill.schema import FORUM_TABLES, FieldKind

TEXTS = [
    *[
        None,
        "",
        " ",
        " padded ",
        "NA",
        "null",
        "plain",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "c:\\",
        "#x",
    ],
    *[
        "two\nlines",
        "a\r\nb",
        "a\rb",
        "\r",
        "e\u0301",
        "🙂" * 300,
        "x" * 255,
        "x" * 256,
        "\t",
    ],
]
TIMESTAMPS = [
    *["2015-03-08 02:30:00"] * 8,
    *[
        "2016-02-29 23:59:59",
        "1582-10-10 00:00:00",
        None,
        "",
        "unknown",
        "0000-00-00 00:00:00",
    ],
    *[
        "2015-02-29 10:00:00",
        "2015-1-02 10:00:00",
        "2015-01-02T10:00:00",
        " 2015-01-02 10:00:00",
    ],
    *[
        "2015-01-02 10:00:00\n",
        "2015-01-02 24:00:00",
        "2015-01-02 10:00:00.5",
        "2015-01-02",
    ],
]
INTEGERS = [*range(8), None, -5, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1]
REPUTATIONS = [*[111, 150, 180, 181, 400] * 4, 1, 110, None, -3, 2**40]
BADGES = ["Gold", "gold", "Gold ", "Silver", "Bronze", "", None, "y" * 300, "y" * 256]
TAGS = [
    "q",
    "Q",
    "q ",
    "q-norm",
    "c++",
    "a.b",
    "axb",
    "it's",
    "${x}",
    "b\\",
    "é",
    "🙂",
    "\uff5e",
]
TAGS += ["x<y", "q><Q", 'a,"b`', "row_label", "{z}", "a\rb"]
NUMBER_FORMATS = [*["{}"] * 30, " {} ", "+{}", "00{}", ""]
MALFORMED_NUMBERS = ["x", "12.5", " ", "1e3", "\t1", "１", "9" * 20, "1_0", "+", "1\n"]

_ROW_COUNTS = dict(zip(FORUM_TABLES, (260, 700, 700, 900, 900, 900)))


def generate_edge_case_forum(seed=7):
    """Generate rows for every export table, keyed by table name."""
    rng = random.Random(seed)
    tables = {name: _random_records(rng, name) for name in FORUM_TABLES}
    tag_names = [
        *TAGS[:8],
        None,
        "",
        "q",
        *TAGS[8:],
        *(f"t{n}" for n in range(85)),
        "c++",
        "late",
    ]
    seq_nos = sorted(
        rng.randrange(-(2**62), 2**62) >> rng.choice([0, 20, 40]) for _ in tag_names
    )
    tables["tag_names"] = [
        {"seq_no": n, "tag_name": tag} for n, tag in zip(seq_nos, tag_names)
    ]
    questions = [
        {"post_id": _id(rng, "posts"), "tag_list": _random_tag_list(rng)}
        for _ in range(600)
    ]
    tables["question_posts"] = questions + questions[:30]
    probes = [
        {"probe_id": n // 2}
        | {f: rng.choice([*range(9), None, -1, 2**62]) for f in ALL_FEATURES}
        for n in range(80)
    ]
    tables["probe_users"] = probes + probes[:5]
    requests = [
        {
            "request_id": n,
            "user_id": rng.choice([None, rng.randrange(260)]),
            "post_id": rng.choice([None, _id(rng, "posts")]),
            "requested_at": datetime(2016, 1, 1)
            + timedelta(microseconds=rng.randrange(10**13)),
        }
        for n in range(50)
    ]
    tables["delete_requests"] = requests + requests[:5]
    feeds = [*FORUM_TABLES, "user_info", "question_posts", "question_posts"] * 5
    tables["csv_files"] = [
        {"file_no": n * 7 - 20, "feed": feed, "file_bytes": _random_csv_file(rng, feed)}
        for n, feed in enumerate(feeds)
    ] + [
        {"file_no": 2**40, "feed": "votes", "file_bytes": b""},
        {"file_no": 2**41, "feed": "unknown", "file_bytes": b"a\nb\n"},
        {"file_no": 2**42, "feed": "question_posts", "file_bytes": b"Id,Unused,,id"},
        {"file_no": 2**43, "feed": "question_posts", "file_bytes": b"\n"},
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _id(rng, table):
    """Return a random ID: usually in range, skewed toward a hot key, sometimes null, negative or very large."""
    key = rng.randrange(_ROW_COUNTS[table])
    return rng.choice([*[key] * 14, key // 9, 1, 1, 1, None, -key, 2**40 + key % 3])


def _random_value(rng, table, field):
    if field.kind is FieldKind.ID:
        return _id(rng, field.parent or ("user_info" if field.optional else table))
    choices = {
        FieldKind.INTEGER: REPUTATIONS if field.name == "reputation" else INTEGERS,
        FieldKind.TEXT: BADGES if field.name == "badge_name" else TEXTS,
        FieldKind.TIMESTAMP: TIMESTAMPS,
        FieldKind.DATE: [timestamp and timestamp[:10] for timestamp in TIMESTAMPS]
        + TIMESTAMPS[:1],
    }
    return rng.choice(choices[field.kind])


def _random_records(rng, table):
    return [
        {"seq_no": n * 1_000_003 - 50, "delivery_no": rng.choice([1, 1, 1, 1, 1, 2, 5])}
        | {
            field.name: _random_value(rng, table, field)
            for field in FORUM_TABLES[table].fields
        }
        for n in range(_ROW_COUNTS[table])
    ]


def _random_tag_list(rng):
    tag_pool = rng.choice(
        [TAGS[:4], TAGS[4:8], TAGS, ["t1", "t84", "late", "unlisted"]]
    )
    tag_list = "".join(f"<{tag}>" for tag in rng.choices(tag_pool, k=rng.randrange(6)))
    return rng.choice(
        [
            *[tag_list] * 10,
            None,
            f"<{tag_list}>",
            tag_list[:-1],
            f"< {tag_list[1:]}",
            "<>",
        ]
    )


def _random_csv_file(rng, feed):
    if feed == "question_posts":
        header = rng.sample(
            ["Id", "Title", "Tags", "Score", "Rating"], rng.choice([4, 5, 5])
        )
        rows = [
            [_random_question_field(rng, column) for column in header]
            for _ in range(12)
        ]
    else:
        header = [f"column\n{n}" for n in range(rng.randrange(1, 9))]
        fields = FORUM_TABLES[feed].fields
        rows = [
            [_random_csv_field(rng, feed, f) for f in fields]
            for _ in range(rng.choice([0, 15, 15, 30]))
        ]
    rows = [rng.choice([row] * 8 + [row[:2], row + ["extra"] * 6]) for row in rows]

    line_ending = rng.choice(["\n", "\r\n", "\r"])
    lines = [
        ",".join(_quote_field(rng, text) for text in row) for row in [header, *rows]
    ]
    text = "".join(
        line + rng.choice([line_ending] * 8 + ["\n\n", "\r\n"]) for line in lines
    )
    text = rng.choice([text, text.rstrip("\r\n"), line_ending + text])
    if feed == "question_posts":
        return text.encode("cp1252", errors="replace").replace(b"plain", b"pl\x81in")
    return text.encode().replace(b"plain", b"pl\xe9\xf0\x9fn")


def _random_csv_field(rng, feed, field):
    value = _random_value(rng, feed, field)
    if value is None or not field.is_number:
        return value or ""
    if rng.random() < 0.008:
        return rng.choice(MALFORMED_NUMBERS)
    return rng.choice(NUMBER_FORMATS).format(value) if value >= 0 else str(value)


def _random_question_field(rng, column):
    choices = {
        "Id": ["17", " 18", "+019", "", "2\n0"],
        "Title": ["“quoted” for 5 €", *TEXTS],
        "Tags": [_random_tag_list(rng)],
        "Score": ["-1", " 7 ", "+3", ""],
        "Rating": ["4", "2.5", ".5", "5.", "-1e-3", "9" * 20, ""],
    }
    return rng.choice(choices[column]) or ""


def _quote_field(rng, text):
    if set(text) & set(',"\r\n') or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text
