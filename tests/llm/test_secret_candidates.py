"""Candidates for credentials in very long values and texts; all values here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tillbook.llm import secret_scan


def found(spark, text):
    rows = secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id int, text string"))
    return rows.select("position", "value", "before").orderBy("number").collect()


@pytest.mark.parametrize("part, n, kept", [("&nbsp;", 100_000, 1), ("&x", 50_000, 0)])
def test_a_value_of_very_many_parts_is_one_candidate(spark, part, n, kept):
    (row,) = found(spark, "see password=a" + part * n + " end")
    # Closing punctuation does not belong to a value.
    assert (row.position, len(row.value), row.before) == (14, 1 + len(part) * n - kept, "see password=")


def test_positions_in_a_text_with_very_many_keys(spark):
    text = " ".join(f"api_key=K{k}x9Qzz{k}" for k in range(20_000))
    frame = secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id int, text string"))
    # The value stands in the text where the row says, with the text before it.
    rows = frame.select("position", "value", "before").collect()
    assert len(rows) == 20_000
    assert all(text[r.position - 1:].startswith(r.value) and text[:r.position - 1][-40:] == r.before for r in rows[::97])
    assert frame.agg(F.sum("position")).first()[0] == sum(r.position for r in rows)


def test_where_values_end(spark):
    values = [r.value for r in found(spark, "token=ab&c&next=d1, secret: 'x y!'; (password=q.w.). pwd=\"Summer 2024.\"")]
    assert values == ["ab&c", "x y!", "q.w", "Summer 2024."]
