"""Small test corpora and helpers. All words, keys and questions are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import brute_force_components, get_query_plan

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka to mi ru ne so ya wa ki mo ta ri".split(),
    "bb": "sch ung ber lich ei ach ver ü pf ge zu heit".split(),
    "cc": "eau oi ment é que lle oux ç tre ieu pa on".split(),
    "dd": "при вет до ро га ми сло во на ко ли ста".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Covers nulls in every column; empty, blank and very long texts; a duplicate row; a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None, "aa", "web"),
    (9002, "", None, "web"),
    (9003, " \t\r\n", "aa", None),
    (9004, "1234 ... !!! 😀", "aa", "web"),
    (9005, generate_text(9005, 60_000), "aa", "books"),
    (9006, generate_text(9006, 40), "aa", "web"),
    (9006, generate_text(9006, 40), "aa", "web"),
    (9007, generate_text(9007, 40), "aa", "web"),
    (9007, generate_text(9008, 40, "bb"), "bb", None),
    (None, generate_text(9009, 40), None, "web"),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with `SCHEMA`, padding missing trailing columns with nulls."""
    return spark.createDataFrame([(*row, None, None)[:4] for row in rows], SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output or intermediate columns."""
    default_names = ("row", "count", "rank", "content", "_range", "_salt", "odd.name")
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in {*default_names, *names}]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_groups(
    rows: Sequence[Sequence], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) using exact all-pairs Jaccard similarity."""

    def get_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    docs = [(row[0], get_shingles(row[1])) for row in rows]
    docs_with_id = [
        (doc_id, shingles) for doc_id, shingles in docs if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(docs_with_id, 2)
        if is_similar(left, right)
    ]
    component_ids = {
        node: min(component)
        for node, component in brute_force_components(edges, dict(docs_with_id)).items()
    }
    return [
        (i, len(shingles), component_ids.get(i), component_ids.get(i) == i)
        for i, shingles in docs
    ]


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_query_plan(df)
    )
