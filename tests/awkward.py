"""Generate a test dataset in which nearly every row is an edge case.

All texts, records and weights are synthetic, and many are intentionally malformed.
"""

import random
from collections.abc import Collection
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tagloom import schema
from tagloom.schema import LABELS
from tests import by_hand
from tests.support import make_arrow_table

TEXTS = [
    None,
    "",
    "?!",
    "NA",
    " NA",
    "Need WATER, 20 tents!",
    "need water 20 TENT",
    "İstanbul Café_2 don't Kelvin 😀 ΟΔΟΣ",
    "We cannot_go, gonna wanna cannoted gimme lemme gotta",
    'boxes, "cities" and churches\\',
    "firemen\r\nshelves\rchildren\nglasses\twas bus running",
    "  axes mice geese s ses  ",
    "water water water water",
    *(" ".join(["w"] * length) for length in (10, 11, 50, 51)),
    " ".join(f"word{i % 700} water" for i in range(3000)),
]
NOUNS = "tent box city church fireman shelf child glass glasses bus wa ax axis axe mouse".split()
EXCEPTIONS = [
    ("children", "child", 0),
    ("children", "child", 0),
    ("axes", "axis", 0),
    ("axes", "axe", 1),
    ("mice", "mouse", 1),
    ("mice", "shelf", 1),
    ("mice", "child", 2),
    ("geese", "goose", 0),
    ("tents", "tentum", 0),
]
RECORDS = [
    None,
    "",
    "id,message,original,genre",
    '"id",message,original,genre',
    '1,"a, b","say ""hi""",news',
    '+2,"line\r\nbreak","ends in \\", spaced ',
    '"3",NA,"None",""',
    "-0004",
    ",,,",
    "5,a,b,c,",
    '6,a"b',
    '7,"open',
    '8,"a"b',
    "9,a\nb",
    "10,a\n",
    " 11,a",
    "1.0,a",
    "٣,a",
    "9223372036854775807,a",
    "9223372036854775808,a",
    '12,"' + 'x"",' * 20000 + '"',
]


def pack_labels(values, names=LABELS) -> str:
    """Serialize labels as semicolon-separated ``name-value`` pairs."""
    return ";".join(f"{name}-{value}" for name, value in zip(names, values))


def _generate_flags(rng: random.Random) -> list[int]:
    constant_flags = {"sea_ice": 0, "hazard": 1}
    return [constant_flags.get(label, int(rng.random() < 0.3)) for label in LABELS]


def _generate_raw_tables(rng: random.Random) -> tuple[list, list]:
    genres = ["news", "News", " news", "", "null", None]
    messages = [
        (*row, rng.choice(TEXTS[:8]), rng.choice(genres)) for row in enumerate(TEXTS)
    ]
    messages += [*messages[:6], (3, None, None, None), (3, "n/a", "", None)]
    messages += [
        (None, "no id", None, "news"),
        (90, "NA", None, None),
        (90, None, None, None),
    ]
    messages += [
        (5, "a second text", None, "news"),
        (-1, "only bad labels", None, "radio"),
    ]
    zeros = [0] * len(LABELS)
    edge_case_names = [
        "Message",
        "",
        "a.b",
        "A.B",
        "x`y",
        "non-food",
        "two words",
        *LABELS[7:],
    ]
    malformed = [
        None,
        "",
        pack_labels(zeros[1:]),
        pack_labels(zeros) + ";",
        pack_labels(zeros) + "\n",
    ]
    malformed += [
        pack_labels([0, "x", "", *zeros[3:]]),
        pack_labels(["٣", *zeros[1:]]),
        ";" * 35,
    ]
    categories = [(n, pack_labels(_generate_flags(rng))) for n in range(1, len(TEXTS))]
    categories += [
        (0, pack_labels(_generate_flags(rng), edge_case_names)),
        (1, ";".join("1" * len(LABELS))),
    ]
    categories += [
        (3, pack_labels([value, *zeros[1:]])) for value in (1, 1, 2, 9, 10, -1, 0)
    ]
    categories += [(4, pack_labels(_generate_flags(rng), LABELS[::-1]))]
    categories += [(None, pack_labels(zeros)), (99, pack_labels(zeros))]
    categories += [
        (key, packed_labels) for key in (-1, 5, 5, None) for packed_labels in malformed
    ]
    return messages, categories


def _generate_model_tables(rng: random.Random) -> tuple[list, list]:
    """Generate a model with two missing labels, an unknown one, and shuffled positions with gaps."""
    labels = [*LABELS[2:], "non-food_ITEMS"]
    rng.shuffle(labels)
    intercepts = [
        (label, 3 * n - 5, rng.uniform(-0.7, 0.2)) for n, label in enumerate(labels)
    ]
    lexicon = by_hand.Lexicon(NOUNS, EXCEPTIONS)
    buckets = sorted(
        {bucket for text in TEXTS[:-1] for bucket in by_hand.vector(text, lexicon)}
    )
    coefficients = [
        (label, bucket, rng.choice([0.0, rng.gauss(0, 2), rng.gauss(0, 2)]))
        for label in [*labels[1:], "unlisted"]
        for bucket in [*rng.sample(buckets, 30), 0, 2**20 - 1]
    ]
    return coefficients, rng.sample(intercepts, len(intercepts))


def tables() -> dict[str, tuple[list, str]]:
    """Return the rows and schema of each table, keyed by table name."""
    rng = random.Random(7)
    messages, categories = _generate_raw_tables(rng)
    coefficients, intercepts = _generate_model_tables(rng)
    stored_messages = [
        (
            n % 50,
            TEXTS[n % 14 + 4 * (n > 40)],
            None,
            rng.choice(["a", "A", None]),
            *_generate_flags(rng),
        )
        for n in range(60)
    ]
    requests = []
    for n, text in enumerate([*TEXTS, *TEXTS, "never seen before"]):
        received_at = datetime(2025, 3, 9, 2, 59, 59, 999999) + timedelta(
            hours=n // 3 * 21
        )
        sent_at = rng.choice(
            [None, datetime(2025, 3, 9, 2, 30), received_at + timedelta(days=400)]
        )
        requests.append((n, text, rng.choice([None, 1, 1, 2, n]), sent_at, received_at))
    reviews = [(n % 45, _generate_flags(rng), _generate_flags(rng)) for n in range(70)]
    flags = _generate_flags(rng)
    reviews += [
        (1, flags, flags),
        (1, flags, flags),
        (2, [0] * 36, [0] * 36),
        (3, None, flags),
    ]
    reviews += [
        (3, flags, invalid)
        for invalid in (None, [], flags[1:], [None, *flags[1:]], [2, *flags[1:]])
    ]
    timestamps = [
        datetime(2025, 3, 8) + timedelta(days=rng.randrange(15)) for _ in range(400)
    ]
    review_log = [
        (n, key, actual, timestamps[n]) for n, (key, actual, _) in enumerate(reviews)
    ]
    annotations = [
        (
            rng.choice([None, 0, 0, *range(60)]),
            rng.choice([None, *range(9)]),
            timestamp,
            packed_labels,
        )
        for timestamp, (_, packed_labels) in zip(
            timestamps, rng.choices(categories, k=len(timestamps))
        )
    ]
    return {
        "review_log": (review_log + review_log[::4], schema.REVIEW_LOG_SCHEMA),
        "annotations": (annotations + annotations[::5], schema.ANNOTATIONS_SCHEMA),
        "messages": (messages, schema.MESSAGES_SCHEMA),
        "message_categories": (categories, schema.CATEGORIES_SCHEMA),
        "message_csv": (list(enumerate(RECORDS)), schema.CSV_RECORDS_SCHEMA),
        "stored_messages": (stored_messages, schema.build_wide_schema(LABELS)),
        "incoming": (requests + requests[::3], schema.REQUESTS_SCHEMA),
        "reviews": (reviews, schema.REVIEWS_SCHEMA),
        "nouns": ([(noun,) for noun in [*NOUNS, ""]], schema.NOUNS_SCHEMA),
        "noun_exceptions": (EXCEPTIONS, schema.NOUN_EXCEPTIONS_SCHEMA),
        "coefficients": (coefficients, schema.COEFFICIENTS_SCHEMA),
        "intercepts": (intercepts, schema.INTERCEPTS_SCHEMA),
        "documents": (list(enumerate(TEXTS)), schema.DOCUMENTS_SCHEMA),
    }


def write(output_dir: Path, empty_tables: Collection[str] = ()) -> str:
    """Write all tables as Parquet files. Those in ``empty_tables`` are written with no rows."""
    for name, (rows, table_schema) in tables().items():
        table = make_arrow_table([] if name in empty_tables else rows, table_schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
