"""Awkward document tables that every operator has to cope with."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, row string, kept string, m int, spans int, leaks int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, empty and very long texts, repeated rows and ids, columns with clashing names."""
    plain = "One small step after another brings the slow walker home before the rain sets in over the hills. "
    rows = [(1, None, "en"), (2, "", "en"), (3, " \n\t", None), (4, plain * 4000, "en"), (5, plain, "en"), (5, plain, "en"),
            (5, "Quite another text under the same number", "en"), (None, plain, "en"), (None, None, None), (6, "x" * 300_000, "en"),
            (7, "\x00 ￿ 🙂 é́ 中文", "zh"), (8, "word", "en")]
    return spark.createDataFrame([(i, t, lang, "s", None if t is None else len(t), "i", "r", "k", 1, 2, 3) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
