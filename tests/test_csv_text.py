"""Tests for parsing numeric CSV fields."""

import re
from itertools import product

from pyspark.sql.functions import col

from nextstop.functions.csv_text import parse_field
from nextstop.session import create_local_df
from tests.support import get_query_plan


def test_parses_integers_strictly_without_regex(spark, capsys):
    # Generate synthetic malformed fields.
    fragments = ["", *"09+-. \t\n\x00\x7f\xa0eL:\u0663"]
    texts = {*map("".join, product(fragments, repeat=3))}
    texts |= {str(sign * (2**63 + offset)) for sign in (1, -1) for offset in (-1, 0, 1)}
    df = create_local_df(spark, zip([None, *texts]), "text string").repartition(1)
    parsed_df = df.withColumn("value", parse_field(col("text"), "bigint"))
    integers = {text: int(text) for text in texts if re.fullmatch("[+-]?[0-9]+", text)}
    expected = {
        text: value for text, value in integers.items() if -(2**63) <= value < 2**63
    }
    assert dict(parsed_df.collect()) == dict.fromkeys([None, *texts]) | expected
    assert "RLIKE" not in get_query_plan(parsed_df, capsys)
