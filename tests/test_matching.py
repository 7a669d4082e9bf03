"""Test line validation and wildcard matching against plain Python on all combinations of edge-case fields."""

import re
from itertools import product

from pickpost.operators.mail.matching import fit, with_pattern
from pickpost.sources.mail import LOCATION_FIELDS, RECIPIENTS
from tests.support import collect_sorted_rows


def test_wildcard_join_of_searches_and_postings_matches_brute_force(spark):
    codes = ["null", "NULL", "", "1"]
    searches = list(product(["null", "1"], codes, codes, codes))
    # Postings are tab-separated, so their codes may contain commas, the delimiter used in patterns.
    postings = list(product(["null", "1", "1,1"], *[[*codes, ",", "1,null"]] * 3))
    expected = [
        (search_id, posting_id)
        for search_id, search in enumerate(searches)
        for posting_id, posting in enumerate(postings)
        if search[0] == posting[0]
        and all(a in ("null", b) for a, b in zip(search[1:], posting[1:]))
    ]

    def make_df(locations: list[tuple], id_column: str):
        return spark.createDataFrame(
            [(i, *location) for i, location in enumerate(locations)],
            [id_column, *LOCATION_FIELDS],
        )

    matches_df = fit(
        with_pattern(make_df(searches, "search"), "search"),
        make_df(postings, "posting"),
        ["posting"],
    )
    assert collect_sorted_rows(matches_df.select("search", "posting")) == expected


def test_recipient_lines_are_validated_field_by_field(spark):
    # Synthetic field values, most of them deliberately invalid.
    fields = ["", "7", "-07", " 7", "7\r", "9" * 19, "a@b.test", '"', "x_management_id"]
    lines = [
        ",".join(parts)
        for num_fields in range(1, 5)
        for parts in product(fields, repeat=num_fields)
    ]

    def get_expected_row(line: str) -> tuple:
        parts = line.rstrip(",").split(",")
        if "management_id" in line:
            return "header", None, None, None
        if len(parts) < 3:
            return "short", None, None, None
        if not all(re.fullmatch("[+-]?[0-9]{1,18}", parts[i]) for i in (0, 2)):
            return "bad_integer", None, None, None
        return "ok", int(parts[0]), parts[1], int(parts[2])

    checked_df = RECIPIENTS.check(
        spark.createDataFrame(list(enumerate(lines)), RECIPIENTS.schema)
    )
    assert collect_sorted_rows(checked_df) == [
        (i, line, *get_expected_row(line)) for i, line in enumerate(lines)
    ]
