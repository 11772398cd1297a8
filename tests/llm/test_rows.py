"""Tests for deduplicating rows by key."""

from cartpath.llm.support.rows import deduplicate_by_key


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(key, f"source {n}", {"n": n}) for key in (1, 2, None) for n in range(20)]
    schema = "id long, chosen string, `odd.name` map<string, int>"
    forward_result, reversed_result = (
        deduplicate_by_key(spark.createDataFrame(input_rows, schema), "id")
        .orderBy("id")
        .collect()
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert [row.id for row in forward_result] == [None, 1, 2]
    assert all(tuple(row) in rows for row in forward_result)
