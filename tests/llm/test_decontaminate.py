"""Benchmark items are found word for word and with other values; lookalikes are left alone."""

from __future__ import annotations

from txnlens.llm import decontaminate

ITEM = ("A train leaves Boston at 9 and drives 60 miles per hour. Another train leaves Albany at 9 and drives 45 miles per hour. "
        "How many hours pass until the trains meet?")
FILLER = "Nothing in this sentence has to do with any question at all, it only fills the page before the rest comes. "


def _leaks(spark, texts, items=((7, ITEM),)):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(items), "item_id bigint, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}


def test_copies_and_new_values_count_but_not_inconsistent_ones(spark):
    changed = ITEM.replace("9", "11").replace("60", "80").replace("45", "52").replace("Boston", "Lyon").replace("Albany", "Paris")
    mixed_up = ITEM.replace("leaves Albany at 9", "leaves Albany at 10").replace("60", "45")
    texts = [FILLER * 3 + ITEM + FILLER, FILLER + changed.upper().lower().replace("lyon", "Lyon").replace("paris", "Paris"), FILLER + mixed_up,
             FILLER * 5, " ".join(ITEM.split()[:10]), None, "", (FILLER + ITEM).upper()]
    assert _leaks(spark, texts) == {(0, 7), (1, 7), (7, 7)}


def test_repeating_templates_match_themselves(spark):
    mean = "What is the mean of 3, 5, 8, 9, 12, 14, 20, 21, 25"
    sums = "What is 3 plus 4? "
    sheet = "".join(f"What is {i} plus {i + 7}? " for i in range(20, 40)) + sums + "What is 5 plus 9?"
    longer = ITEM.replace("and drives 45", "and then drives 45")
    assert _leaks(spark, [FILLER + mean, sheet, longer], [(1, mean), (2, sums), (7, ITEM)]) == {(0, 1), (1, 2), (2, 7)}


def test_names_that_open_a_sentence(spark):
    ducks = "Janet has 16 ducks. Janet sells 3 eggs per day. How much money does Janet make?"
    pair = "Tom has 5 apples. Janet has 3 apples. How many apples do they have together?"
    novel = "Who wrote the novel Dracula?"
    texts = [ducks.replace("Janet", "Maria"), pair.replace("Tom", "Ali").replace("Janet", "Maria"), "Chapter One " + novel, "Shelley wrote the novel Frankenstein."]
    assert _leaks(spark, texts, [(1, ducks), (2, pair), (3, novel)]) == {(0, 1), (1, 2), (2, 3)}


def test_names_of_several_words_and_written_numbers(spark):
    item = "Anna flies from Paris to Rome with 7 bags and 3 hats. Anna leaves 2 bags in Rome. How many bags does Anna bring home to Paris?"
    other = item.replace("Anna", "Mary Ann").replace("Paris", "New York").replace(" 7 ", " fifteen ").replace(" 3 ", " twenty-five ").replace(" 2 ", " zero ")
    mixed_up = other.replace("home to New York", "home to San Jose").replace("in Rome", "in New York").replace("zero", "fifteen")
    assert _leaks(spark, [FILLER + other, FILLER + mixed_up], [(1, item)]) == {(0, 1)}


def test_a_long_quotation_counts_whatever_its_share(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    texts = [FILLER + " ".join(words[100:350]), FILLER + " ".join(words[100:140])]
    assert _leaks(spark, texts, [(1, " ".join(words))]) == {(0, 1)}


def test_short_items_count_word_for_word(spark):
    items = [(1, "Who discovered radium?"), (2, "Name 7 blue rivers."), (3, "Yes.")]
    texts = [FILLER + "who discovered radium, then? Yes.", FILLER + "Name 8 blue rivers.", "Name 7 blue rivers"]
    assert _leaks(spark, texts, items) == {(0, 1), (2, 2)}


def test_shuffled_joins_and_a_crowded_filter_change_nothing(spark, monkeypatch):
    texts = [FILLER + ITEM, FILLER * 5, ITEM.replace("9", "11"), ITEM]
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    monkeypatch.setattr(decontaminate, "FILTER_BITS", 64)
    assert _leaks(spark, texts) == {(0, 7), (2, 7), (3, 7)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = decontaminate.drop_leaking(docs, spark.createDataFrame([(7, ITEM)], "item_id bigint, text string"))
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_odd_tables(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (None, ITEM), (3, ""), (4, "too few words")], "item_id bigint, text string")
    assert decontaminate.find_leaks(odd_docs, benchmark).collect() == []
    kept = decontaminate.drop_leaking(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert decontaminate.find_leaks(no_docs, benchmark).collect() == []
    assert decontaminate.find_leaks(odd_docs, benchmark.limit(0)).collect() == []
