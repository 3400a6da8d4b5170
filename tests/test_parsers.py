"""Parsers on very long and malformed input; the lines are made up for the test."""

from riverbed.functions.parsing import parse_csv_order_line, parse_order_payload


def test_long_csv_fields_and_lines(spark):
    lines = ['o1,"' + "a" * 1_000_000 + '",5.00', 'o2,"' + 'a""' * 200_000 + '",5', "o3," + "word " * 100_000 + ",5", "word " * 100_000,
             "o4,c,1.50", "o5,c d ,x", 'o6,"a,b",2', "o7,,2"]
    rows = parse_csv_order_line(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r.ok for r in rows] == [True, True, True, False, True, False, True, False]
    assert [len(r.customer) for r in rows[:3]] == [1_000_000, 400_000, 499_999]
    assert rows[6].customer == "a,b"


def test_text_after_a_payload_is_rejected(spark):
    good = '{"order":"a","amount":1}'
    values = [good, f" {good}\n", good + " xyz", good + good, good + "," + good, good + "]", good + "}", good + '] {"x":1}', good + ',"z":1', "", None, "[" + good + "]"]
    rows = parse_order_payload(spark.createDataFrame([(x,) for x in values], "msg_value string")).collect()
    assert [r.ok for r in rows] == [True, True] + [False] * 10
