"""Small document tables with nulls, empty and long texts, ties, repeated rows and clashing column names. All made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, count long, shard int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "ta") for b in ("", "n", "r", "sto", "vel", "dim")]


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if r.random() < 0.1 else "") for _ in range(words))


def texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 30_000)
    base = prose(2, 200).split(" ")
    near = [*base[:100], "changed", *base[101:]]
    return [
        (1, None), (2, ""), (3, " \n\t"), (4, long), (5, long), (6, " ".join(base)), (7, " ".join(near)), (8, "  " + "\n".join(base)),
        (9, prose(3, 200)), (10, "x"), (10, "x"), (None, prose(4, 80)), (None, None), (11, "é汉🙂 " * 60), (12, "x " * 90), (13, "one two three four"),
    ]


def documents(spark, rows=None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None, None if i is None else f"s{i % 2}", None, False, 7, 9) for i, t in rows], SCHEMA)
