"""Test CSV field counting."""

from __future__ import annotations

from pyspark.sql.functions import col, size

from loadcast.functions.parsing import csv_fields, count_csv_fields
from loadcast.session import small_table


def test_field_count_matches_number_of_parsed_fields(spark):
    # All lines, including the malformed ones, are synthetic.
    expected = {
        "": 1,
        ",": 2,
        "a,é,": 3,
        '"a,b",c': 2,
        '"a"",b",,': 3,
        '"open,b': 2,
        'a"b,c': 2,
    }
    df = small_table(spark, [(text,) for text in expected], "line STRING")
    line = col("line")
    for field_count in (count_csv_fields(line), size(csv_fields(line))):
        assert dict(df.select(line, field_count).collect()) == expected
