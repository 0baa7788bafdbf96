"""Small test corpora. All texts are synthetic."""

import random

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "two words",
    "it's  we'll\n\n  THEY'RE \x0b\x0c 12345 6.5%",
    "<|endoftext|> \n\n<|startoftext|>",
    "no\u00a0break \u00a0 em\u2003 \u2003space \u0085 next\u2028line \u3000 \x1c \x1f \ufeff \u180e x",
    "e\u0301 \u0301 ÀÉÎ İstanbul ΟΔΟΣ ß ǅ",
    "東京 タワー 🎬🎬 👩\u200d👩\u200d👧 \U0010ffff",
    "nul\0byte \0 \x7f",
    "a" * 3_000,
    " " * 500 + "x" + "\n" * 500,
]


def generate_prose(
    rng: random.Random,
    num_words: int,
    syllables=("ka", "lo", "mi", "ten", "ras", "u", "dor", "pe", "shi"),
) -> str:
    """Generate sentences of random synthetic words, about three sentences per line."""
    text = ""
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(5, 15))
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        text += f"{sentence.capitalize()}.{rng.choice('  ' + chr(10))}"
        num_words -= sentence_length
    return text.strip()


def generate_edge_case_rows(long_text_words: int = 20_000) -> list[tuple]:
    """Generate edge-case, typical and very long texts, plus null, boundary and duplicate IDs and a duplicate row."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 300)) for _ in range(30)),
        generate_prose(rng, long_text_words),
    ]
    duplicate_row = (7_000, generate_prose(rng, 60))
    id_edge_cases = [
        (None, "no id"),
        (None, "no id either"),
        (-(2**63), "least id"),
        (2**63 - 1, "most id"),
        (4, "same id"),
    ]
    return [*enumerate(texts), *id_edge_cases, duplicate_row, duplicate_row]


def with_conflicting_columns(df, *col_names):
    """Add map columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    col_names = dict.fromkeys(
        [*col_names, "row", "count", "_pieces", "_piece", "text_hash", "odd.name"]
    )
    return df.selectExpr("*", *(f"map('made', 'up') AS `{name}`" for name in col_names))


def create_documents_df(spark, rows, *conflicting_cols):
    return with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), *conflicting_cols
    )
