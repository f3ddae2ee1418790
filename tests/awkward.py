"""Edge-case input tables. All notes, chat turns and corrupted texts here are synthetic test data."""

import csv
import io
import random
import unicodedata
from datetime import UTC, datetime, timedelta

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\r",
    " \t\r\n\xa0\u3000",
    "NA",
    "null",
    "007",
    '"',
    '""',
    '"""',
    '""a "b" c"',
    ' "quoted" ',
    "abcdefghij",
    "abcdefghijk",
    "a  b   c    d",
    "🙂" * 10,
    "𝛼" * 11,
    "가나다라마바사아자차",
    "back\\slash\\",
    'ends in \\"',
    "#not a comment, 100% {input} $1",
    "\ufeffstarts with a mark",
    "a\rb\r\nc\nd\x85e\u2028f\x1cg\u200bh",
    "“curly” ‘single’ quotes here",
    "before<|endoftext|>after the lung",
    "lung <|eot_id|> English: rib\nEnglish: lung",
    "The lungs are clear.",
    "폐는 깨끗하게 보입니다.",
    unicodedata.normalize("NFD", "폐 결절이 보인다."),
]

TEXT_FRAGMENTS = (
    "lung Lung LUNGS lungs rib nodule mass lesion the the the a X-ray É 폐 폐에 늑골 결절 결절이 종괴 종괴가 병변 혹 "
    "보인다 보입니다 아니다 합니까 없니다 니다 보여요 . . , ? ! ( ) .. a.b 1. .5 2.5 1,200 1200 5 5 3-4 5mm mm cm m mg "
    'mmHg mL ml Liters % %a &amp;lt; &quot; <skipped> Note: NOTE: 참고: denote: tranſlation Translation note “ ” " \\'
).split()
SEPARATORS = [" "] * 12 + [
    "",
    "",
    "  ",
    "\n",
    "-\n",
    "\t",
    "\xa0",
    "\r\n",
    "\x1f",
    "\u2003",
]

GLOSSARY = [
    ("lung", "폐", None),
    ("rib", "늑골", []),
    ("nodule", "결절", ["혹", None, ""]),
    ("mass", "종괴", ["혹"]),
    ("lesion", "병변", ["결절이"]),
    ("x-ray", "엑스선", ["rib"]),
    ("a", "", None),
]
STEMS = [
    ("lungs", "lung"),
    ("폐에", "폐"),
    ("결절이", "결절"),
    ("종괴가", "종괴"),
    ("보입니다", "보이다"),
    ("보인다", "보이다"),
]
SYNONYMS = [
    ("결절", "종괴"),
    ("결절", "종괴"),
    ("종괴", "병변"),
    ("결절", "혹"),
    ("혹", "결절"),
    ("lung", "폐"),
    ("mm", "cm"),
]


def random_text(rng):
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TEXTS)
    return "".join(
        rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
        for _ in range(rng.randint(1, 14))
    )[:-1]


def random_texts(count, seed=0):
    rng = random.Random(seed)
    return EDGE_CASE_TEXTS + [random_text(rng) for _ in range(count)]


def to_csv_text(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def _random_timestamp(rng):
    """Return one of a few timestamps around midnight UTC, so that ties are common."""
    return datetime(2025, 3, 9, tzinfo=UTC) + timedelta(
        microseconds=rng.choice([-1, 0, 1, 30_000_001, 10**11])
    )


def _random_domain(rng):
    other_domains = [
        "기초의학",
        "의 학",
        unicodedata.normalize("NFD", "의학"),
        "ICT",
        "기계",
        "",
        None,
    ]
    return rng.choice(["의학"] * 6 + other_domains)


def _generate_tech_corpus(rng):
    pairs = [(text, "폐에 결절이 보인다고 한다.") for text in EDGE_CASE_TEXTS]
    pairs += [("The lung has a nodule.", text) for text in EDGE_CASE_TEXTS]
    rows = [
        (1, "train", "의학", None, en, ko)
        for en, ko in [*pairs, ("lung rib " * 300, "폐 늑골 " * 300)]
    ]
    for _ in range(200):
        split = rng.choice(
            ["train", "train", "train", "validation", "holdout", "Train"]
        )
        source = rng.choice([1, 1, 2, 3, None, rng.randint(4, 40)])
        rows.append(
            (
                source,
                split,
                _random_domain(rng),
                None,
                random_text(rng),
                random_text(rng),
            )
        )
    rows += rng.sample(rows, 20)
    return [
        (pair_id, *row)
        for pair_id, row in zip(rng.sample(range(-50, 1000), len(rows)), rows)
    ]


def _generate_test_corpus(rng):
    sections = ["findings", "findings", "findings", "Findings", "", None]
    sources = random_texts(60, rng.random())
    return [
        (2 * i, random_text(rng), text, rng.choice(sections))
        for i, text in enumerate(sources)
    ]


def _generate_files(rng, columns):
    header = ",".join(columns)
    contents = [
        "",
        "\n\r\n",
        "\ufeff",
        header,
        f"\ufeff\n{header}\r\n\r\n",
        f'{header}\n""\n \n',
        f" {header}\na,b,c",
    ]
    for _ in range(30):
        field_names = rng.sample(
            [*columns, "serial"], len(columns) + rng.choice([0, 1, 1, 1])
        )
        records = [
            [
                _random_domain(rng) if name == "domain" else random_text(rng)
                for name in field_names
            ]
            for _ in range(rng.randint(1, 12))
        ]
        ragged_records = [
            rng.choice([record] * 6 + [record[1:], [*record, ""], []])
            for record in records
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n"])
        bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
        content = bom + to_csv_text(
            [field_names, *ragged_records], quoting=quoting, lineterminator=line_end
        )
        contents.append(content.removesuffix(rng.choice([line_end, ""])))
    contents.append(contents[-1])
    return [
        (i, "part.csv", rng.choice(["train", "validation"]), content)
        for i, content in enumerate(contents)
    ]


def _generate_notes(rng):
    texts = random_texts(40, rng.random()) + [
        "lung rib nodule. " * 300,
        "x " + "nodule " * 400,
    ]
    rows = [
        (
            i,
            rng.choice([7, None]),
            random_text(rng),
            rng.choice([_random_timestamp(rng), None]),
            text,
        )
        for i, text in enumerate(texts)
    ]
    rows.append(
        (2**63 - 1, -(2**63), "", datetime(1500, 1, 1, 0, 0, 0, 1, UTC), "a\0b")
    )
    return rows + rng.sample(rows, 15)


def _generate_outputs(rng):
    rows = []
    for _ in range(600):
        source = random_text(rng)
        reference = random_text(rng)
        words = rng.choice(
            [reference, reference, source] if reference and source else [""]
        ).split(" ")
        edited = " ".join(
            word if rng.random() < 0.8 else rng.choice(TEXT_FRAGMENTS) for word in words
        )
        hypothesis = rng.choice(
            [edited, edited, edited + " " + edited, random_text(rng)]
        )
        system = rng.choice(["base", "base", "tuned", "tuned", "tuned_early", "Tuned"])
        rows.append(
            (
                2 * rng.randint(-2, 85),
                system,
                source,
                reference,
                hypothesis,
                _random_timestamp(rng),
            )
        )
    rows.append((0, "no_reference", "lung", None, "폐", _random_timestamp(rng)))
    rows.append((0, "no_answer", "lung", "폐", None, _random_timestamp(rng)))
    rows.append((1, "blank_reference", None, " ", "폐", _random_timestamp(rng)))
    return [(output_id, *row) for output_id, row in enumerate(rows)]


def _generate_conversations(rng):
    turn_numbers = [None, -2000, -1, 0, 0, 1, 2, 1023, 1024, 1 << 40]
    roles = ["user", "assistant", "\uffee", "🙂", "", None]
    rows = [
        (
            rng.randint(0, 12),
            rng.choice(turn_numbers),
            rng.choice(roles),
            random_text(rng),
        )
        for _ in range(150)
    ]
    return rows + rng.sample(rows, 20)
