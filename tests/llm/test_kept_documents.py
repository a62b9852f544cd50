"""What stays of documents after near duplicates are dropped, with repeated ids and clashing column names."""

from linetally.llm.near_duplicates import without_near_duplicates


def test_one_row_of_each_id_and_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"),
        (3, "other words", "d"), (3, "any words", "c"), (4, None, "e"), (4, "", "f"), (5, None, "g"),
        (None, "no id", "h"), (None, "no id", "h"),
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, `rows` STRING")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([
        (1, text, "a"), (3, "any words", "c"), (4, None, "e"), (5, None, "g"), (None, "no id", "h"), (None, "no id", "h")], key=str)
    assert without_near_duplicates(docs.limit(0)).count() == 0
