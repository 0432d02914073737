"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = {
    "de": ["sch", "ung", "keit", "ein", "ver", "ü", "ß", "pf"],
    "en": ["the", "ing", "wh", "ly", "ed", "ea", "ble", "ou"],
    "ru": ["ст", "но", "ова", "при", "ый", "ть", "ж", "ще"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "x",
    "123 !!! ...",
    "ÉCOLE École école İstanbul ǅ",
    "nul\0byte \x1c\x85\xa0 \u2003 \u3000 wide\u2028spaces \ufeff\uffff",
    "😀👩‍👩‍👧 日本語のテキスト " * 3,
    "it's  they'LL   <|endoftext|> \r\n\r\n tail  ",
    "a" * 5_000,
    "same " * 3_000,
]


def generate_text(seed, n_words, language="en"):
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


LONG_TEXT = "\n".join(generate_text(line, 100) for line in range(400))


def make_docs_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a DataFrame from tuples or plain texts. Plain texts use their 0-based index as the id."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return spark.createDataFrame(rows, schema).coalesce(2)


def make_edge_case_docs_df(spark, *conflicting_columns):
    """Build documents with edge-case and long texts, a duplicate row and a null id.

    Extra columns cover a map type, a dotted name and name collisions.
    """
    rows = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        (99, "twice the same"),
        (99, "twice the same"),
        (None, "no id"),
    ]
    extra_columns = [f"'theirs' AS `{name}`" for name in ("a.b", *conflicting_columns)]
    return make_docs_df(spark, rows).selectExpr(
        "*", "map(1, NULL) AS nested", *extra_columns
    )
