from datetime import date, datetime, timezone

import numpy as np
import pytest

from pickpost.functions.blocks import score_keys, top_k_columns, top_items_by_votes
from pickpost.functions.expressions import score_key, utc_day
from pickpost.functions.frames import constant_array
from pickpost.functions.text import decode_utf8, is_integer, split_fields, to_number
from tests.support import get_physical_plan


def check(spark, build_expr, cases: dict, input_type: str = "string"):
    df = spark.createDataFrame([(value,) for value in cases], f"given {input_type}")
    actual = [row[0] for row in df.selectExpr(build_expr("given")).collect()]
    assert dict(zip(cases, map(repr, actual))) == {
        value: repr(expected) for value, expected in cases.items()
    }


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {
        "3": 3.0,
        " 3 ": 3.0,
        "+2": 2.0,
        "4.": 4.0,
        ".5": 0.5,
        "45e-1": 4.5,
        "-0": 0.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "x",
        "NaN",
        "Infinity",
        "1e999",
        "3,5",
        "４",
        "1d",
        "0x1p3",
        "3\n",
        "\t3",
    ]
    check(spark, to_number, valid | dict.fromkeys(invalid))


def test_is_integer_allows_at_most_18_digits_and_no_whitespace(spark):
    valid = {"02": 2, "+7": 7, "-0": 0, "9" * 18: 10**18 - 1}
    invalid = [None, "", " 2", "2\n", "2.0", "x2", "0" * 19, "２"]
    check(
        spark,
        lambda column: f"if({is_integer(column)}, bigint({column}), NULL)",
        valid | dict.fromkeys(invalid),
    )


def test_split_fields_ignores_quoting_and_drops_only_trailing_empty_fields(spark):
    cases = {
        "a,b,,": ["a", "b"],
        ",a,,b": ["", "a", "", "b"],
        '"a,b"': ['"a', 'b"'],
        "a, ": ["a", " "],
    }
    check(spark, lambda line: split_fields(line, ","), cases)
    check(spark, lambda line: split_fields(line, "\t"), {"a,b\t c\t\t": ["a,b", " c"]})


def test_only_valid_utf8_is_decoded(spark):
    # Deliberately malformed UTF-8: invalid byte, truncated, overlong, surrogate, out-of-range code point.
    invalid = [b"\xff", b"\xe3\x81", b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]
    valid = {text.encode(): text for text in ["", "a\x00", "é😀", "�"]}
    check(spark, decode_utf8, valid | dict.fromkeys(invalid), "binary")


def test_utc_day_handles_day_boundaries_and_pre_epoch_timestamps(spark):
    timestamp_parts = [
        (2024, 7, 1),
        (2024, 6, 30, 23, 59, 59, 999_999),
        (1969, 12, 31, 23),
    ]
    cases = {
        datetime(*parts, tzinfo=timezone.utc): date(*parts[:3])
        for parts in timestamp_parts
    }
    check(spark, utc_day, cases, "timestamp")


def test_sql_and_numpy_score_keys_round_half_away_from_zero(spark):
    cases = {
        1 / 128: 7813.0,
        -1 / 128: -7813.0,
        0.3: 300_000.0,
        4e-7: 0.0,
        1.2345674: 1_234_567.0,
    }
    check(spark, score_key, cases, "double")
    assert score_keys(np.array(list(cases))).tolist() == list(cases.values())


def test_constant_array_preserves_values_and_is_constant_folded(spark):
    texts = ["it's", '"\\', "${env:HOME}", "\n\x00", "😀", "null"]
    numbers = [0.1, 1 / 3, 5e-324, np.inf]
    arrays = constant_array(texts, "string"), constant_array(numbers, "double")
    df = spark.range(1).select(*arrays).toDF("texts", "numbers")
    assert tuple(df.first()) == (texts, numbers)
    assert "from_json" not in get_physical_plan(df) and "Json" not in get_physical_plan(
        df
    )


def test_votes_are_summed_and_negative_infinity_excludes_item():
    votes = [
        (0, 7, 1.0),
        (0, 9, -2.0),
        (0, 7, 1.0),
        (0, 4, 2.0),
        (0, 3, 9.0),
        (0, 3, -np.inf),
        (2, 9, 0.0),
    ]
    top_items = top_items_by_votes(3, *map(np.array, zip(*votes)), count=3)
    assert top_items["items"].to_pylist() == [[4, 7, 9], [], [9]]
    assert top_items["scores"].to_pylist() == [[2.0, 2.0, -2.0], [], [0.0]]


@pytest.mark.parametrize("magnitude", [1, 1e15, 1e300])
def test_top_k_columns_matches_stable_sort(magnitude):
    keys = (
        np.random.default_rng(1).choice([-np.inf, -1.0, 0.0, -0.0, 2.0, 3.0], (200, 17))
        * magnitude
    )
    for k in (1, 5, 17, 30):
        assert (
            top_k_columns(keys, k) == np.argsort(-keys, axis=1, kind="stable")[:, :k]
        ).all()
