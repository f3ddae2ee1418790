"""Small synthetic corpora for the tests."""

import os
import random

from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  two  words ",
    "tab\tline\r\nfeed\vand\fform \n\n end\n",
    "no\u00a0 break \u3000wide\u2028 space\x1c \x85 ",
    "결절 e\u0301 \u0301 😀 İSTANBUL ΟΔΟΣ ß",
    "it's  I'LL 's 1,234.5 <|endoftext|> x<|startoftext|>y",
    "#*$%&|<> \0 ▁marked",
]
# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "start",
    "kept",
    "ids",
    "weight",
    "_lane",
    "class_id",
    "odd.name",
)


def generate_text(seed, n_words, vocab_size=2000):
    """Generate synthetic text with a long-tailed word frequency distribution."""
    syllables = ["ka", "ti", "on", "re", "mul", "es", "a", "ber", "é", "sho"]
    word_ids = random.Random(seed).choices(
        range(vocab_size), [1 / (n + 9) for n in range(vocab_size)], k=n_words
    )
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, texts, langs=None):
    """Build a documents DataFrame with sequential IDs from 0, plus edge cases that every operator must handle.

    These are a duplicate row, a duplicate ID with null text, a row with a null ID, and conflicting column names.
    """
    langs = langs or ["en"] * len(texts)
    rows = [
        (i, text, lang, [None, "a", "b"][i % 3], -1)
        for i, (text, lang) in enumerate(zip(texts, langs))
    ]
    if rows:
        rows += [rows[-1], (len(rows) - 1, None, *rows[-1][2:]), (None, *rows[-1][1:])]
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df):
    extra_columns = (
        f"map('extra', 1) AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns).coalesce(3).checkpoint()


def get_reference_token_ids(tokenizer_file, texts, plain=False):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    tokenizer.encode_special_tokens = plain
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
