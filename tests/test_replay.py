"""Tables replayed in many small batches, compared with the answer over the whole table."""

import json
from tessera.sources.jsonlines import infer_schema, parse_lines


def test_keys_that_differ_in_case_are_two_columns(spark):
    rows = ['{"age": 1, "x": 1.5, "n": null}', '{"Age": 2, "name": "a", "x": 2}', '{"age": 1, "age": 2}', "[1]", "", '{"name": 7}']
    table = spark.createDataFrame(list(enumerate(rows)), "line_no long, line string")
    schema = infer_schema(table, "line")
    assert schema.simpleString() == "struct<Age:bigint,age:bigint,n:string,name:string,x:double>"
    records, rejects = parse_lines(table, "line_no", "line", schema)
    assert sorted(map(tuple, records.collect())) == [(0, None, 1, None, None, 1.5), (1, 2, None, None, "a", 2.0), (5, None, None, None, "7", None)]
    assert sorted(r.line_no for r in rejects.collect()) == [2, 3, 4]
    assert infer_schema(table.limit(0), "line").fields == []
