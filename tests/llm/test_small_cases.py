"""Letters, slot counts, hidden keys and repeated rows in the corpus operators."""

import pytest
from pyspark.sql import functions as F

from lectern.llm import language, pseudonyms, sharding
from lectern.llm.near_duplicates import keep_one_of_each


def test_number_signs_are_no_letters():
    coders = {"en": language._compressor(b"the house and the garden"), "de": language._compressor(b"das Haus und der Garten")}
    for text in (None, "", "12 ½ ² ① _ !", "\n\t"):
        assert language.choose(text, coders) == ("und", 0.0)
    assert language.choose("½ the garden", coders)[0] == "en"


@pytest.mark.parametrize("slots", [0, 1, 16, 1000])
def test_slot_counts_must_be_prime(slots):
    with pytest.raises(ValueError):
        sharding.fill_slots(["a"], slots)


def test_small_tables_are_shared_evenly():
    owners = sharding.fill_slots(["a", "b", "c"], 101)
    assert sorted(owners.count(i) for i in range(3)) == [33, 34, 34]


def test_plans_do_not_show_the_key(spark):
    docs = spark.createDataFrame([(1, "call +14155550123")], "doc_id bigint, text string")
    renamed = pseudonyms.without_private_values(docs, "a key for this test")
    plan = renamed._jdf.queryExecution().toString()
    assert "a key for this test" not in plan and pseudonyms.derived_key("a key for this test") in plan
    other = pseudonyms.without_private_values(docs, "another key").first().text
    assert other != renamed.first().text != "call +14155550123"


def test_the_first_of_rows_with_one_id_and_text_stays(spark):
    rows = [(1, "some text of a document", s, {"k": s}) for s in ("c", "a", None, "b")]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id bigint, text string, hash string, doc map<string,string>").repartition(3)
        assert [r["hash"] for r in keep_one_of_each(docs.withColumn("n", F.lit(0))).collect()] == ["a"]
