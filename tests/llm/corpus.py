"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioubcdfgklmnrst", k=pick.randint(2, 7))) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Null, empty, blank, very long and repeated texts, and rows without an id or repeated whole."""
    base = sentence(1, 120)
    texts = {
        1: base,
        2: base,
        3: base.replace(base.split()[60], "other", 1),
        4: None,
        5: "",
        6: " \t\n ",
        7: "two words",
        8: "two words",
        9: sentence(2, 60_000),
        10: "Grün 漢字 😀 <|endoftext|>\r\nÀ ça",
        11: sentence(3, 80),
    }
    rows = [(k, text, "en", None if k == 11 else f"s{k % 2}", None) for k, text in texts.items()]
    return [*rows, rows[-1], (None, sentence(4, 70), None, None, None)]


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
