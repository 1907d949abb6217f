"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
import string

import duckdb

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = "ka lo mi ren tas vo shi ne dor al en tu bri sa pe".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = "score label ids keep_id group_size kept class_id pivot spans removed edit row trains _salt".split()


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_sentence(rng: random.Random, num_words: int = 12) -> str:
    return " ".join(words(rng, num_words)).capitalize() + "."


def random_prose(rng: random.Random, num_lines: int = 4) -> str:
    return "\n".join(random_sentence(rng, rng.randint(6, 25)) for _ in range(num_lines))


LONG_TEXT = random_prose(random.Random(0), 12_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "Ünï çödé ÄÖ 漢字かな 🙂🙂 e\u0301",
    "tab\tand\r\nreturn\x0b\x0c \x00 nul \u00a0 wide\u3000 \u2003 gap  ",
    "it's <|endoftext|> 12,345.67 !!!",
    "w" * 70_000,
    LONG_TEXT,
    LONG_TEXT.upper(),
]


def documents(spark, texts):
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def run_sql(data_dir, sql: str):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
