"""Rules and their measurements against plain counting; quality scores on separable labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from txnlens.llm import jobs, quality_model, quality_rules


def _counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measurements_match_plain_counting(spark, odd_docs, no_docs):
    draw = random.Random(4)
    texts = ["".join(draw.choice(["a", "b ", "c ", " ", "\n", "é ", "#", "|", "\x00", "\x85", " ", "x y z ", "\t", "A"])
                     for _ in range(draw.randint(0, 80))) for _ in range(3000)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for docs in (made, odd_docs):
        rows = quality_rules.rule_ledger(docs).select(*quality_rules.MEASURES[:5]).collect()
        assert Counter(map(tuple, rows)) == Counter(_counted(r["text"]) for r in docs.collect())
    assert quality_rules.rule_ledger(no_docs).collect() == []


def test_policies_and_ablation_come_from_the_bits(spark, no_docs):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good), (2, "too short"), (3, good.upper()), (4, (good + " ### ") * 3)], "doc_id bigint, text string")
    ledger = quality_rules.rule_ledger(docs)
    assert [r["doc_id"] for r in ledger.where(quality_rules.apply_policy("web-1")).collect()] == [1]
    assert sorted(r["doc_id"] for r in ledger.where(quality_rules.apply_policy("base")).collect()) == [1, 3]
    effect = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.rule_ablation(ledger, "web-1").collect()}
    assert effect["too_short"] == (1, 1) and effect["shouting"] == (1, 1) and effect["repeats_itself"] == (1, 1)
    assert quality_rules.rule_ablation(quality_rules.rule_ledger(no_docs), "base").collect() == [("repeats_itself", 0, 0), ("few_spaced_words", 0, 0)]
    assert [r["doc_id"] for r in quality_rules.keep_good(docs).collect()] == [1]


def test_clean_texts_of_any_script_pass(spark):
    draw = random.Random(8)

    def text(first, letters, length, gap, n=90):
        return gap.join("".join(chr(first + draw.randrange(letters)) for _ in range(length)) for _ in range(n))
    clean = [text(0x430, 32, 6, " ") + " IBM", text(0x3B1, 17, 6, " ") + " IBM", text(0x627, 20, 5, " ") + " IBM", text(0x915, 30, 4, " ") + " IBM",
             text(0x4E00, 3000, 40, "。"), text(0x4E00, 3000, 40, "。\n"), text(0x3042, 80, 40, "、 "), text(0xE01, 40, 60, " ")]
    bad = [text(0x410, 32, 6, " "), text(0x430, 32, 40, " "), text(0x4E00, 3000, 20, "。", 2)]
    docs = spark.createDataFrame(list(enumerate(clean + bad)), "doc_id bigint, text string")
    assert sorted(r["doc_id"] for r in quality_rules.keep_good(docs).collect()) == list(range(len(clean)))


def test_base_rules_count_words_by_their_spaces(spark, tmp_path):
    """The base rules hold in every script, though the pipeline's policy keeps clean texts without spaces."""
    chinese, thai = ("".join(chr(first + i * 7 % size) for i in range(600)) for first, size in ((0x4E00, 3000), (0xE01, 40)))
    english, repeated = " ".join(f"word{i}" for i in range(50)), "one two three " * 30
    texts = [chinese + " " + chinese[::-1], thai, english, english[:-7], repeated, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    verdicts = {r["doc_id"]: (r["n_words"], r["base_failed"], r["kept"]) for r in jobs.quality_verdicts(spark, str(tmp_path)).collect()}
    assert verdicts == {0: (2, True, False), 1: (1, True, False), 2: (50, False, True), 3: (49, True, False), 4: (90, True, False), 5: (0, True, False)}
    assert sorted(r["doc_id"] for r in quality_rules.keep_good(docs).collect()) == [0, 1, 2]


def test_filter_keeps_all_columns(odd_docs):
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == 0


def test_preferences_separate_good_from_bad(spark, odd_docs, no_docs):
    draw = random.Random(6)

    def text(good):
        return " ".join(f"w{draw.randrange(900)}" + "#$" * (not good) for _ in range(draw.randint(60, 300)))
    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_model.fit_quality(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "quality"))
    scored = quality_model.score_quality(table, model).join(table, "doc_id").where("doc_id >= 300").collect()
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in quality_model.score_quality(odd_docs, model).collect())
    even = quality_model.fit_quality(no_docs, table.select("doc_id", "quality"))
    assert {r["score"] for r in quality_model.score_quality(odd_docs, even).collect()} == {0.5}
