import re
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from scenelake.functions import files, log_lines, times
from scenelake.functions.text import parse_as_type, parse_json_strict
from scenelake.functions.tile_filter import (
    DEFAULT_TILE_FILTER,
    first_failing_item,
    matches_tile_filter,
)
from scenelake.functions.titles import standard_parts, starts_like, tile_of
from scenelake.schemas import Table
from scenelake.sources.literals import create_local_df
from tests.support import md5, title


@pytest.fixture
def applied(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_local_df(
            spark,
            Table.of("values", value=data_type),
            ({"value": value} for value in values),
        )
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


TILES = [
    "01ABC",
    "05CNT",
    "23EAB",
    "24EAB",
    "26EAB",
    "33XWG",
    "33XWH",
    "34XAA",
    "41UFW",
]


@pytest.mark.parametrize(
    ("tile_filter", "kept"),
    [
        (DEFAULT_TILE_FILTER, ["23EAB", "26EAB", "33XWG", "33XWH", "34XAA", "41UFW"]),
        ([], TILES),
        ("", TILES),
        ("()", TILES),
        ("!()", []),
        (["E"], ["23EAB", "24EAB", "26EAB"]),
        ("e", []),
        ("33X", ["33XWG", "33XWH"]),
        ("!!33XWG", ["33XWG"]),
        ("X, !33X", ["34XAA"]),
        (["!(X,!(33X,!33XWG))", "!E", "!A", "!C"], ["33XWH", "41UFW"]),
        (".", []),
        ("%", []),
        ("3.X", []),
    ],
)
def test_tile_filter_selects_matching_tiles(applied, tile_filter, kept):
    results = applied(
        lambda col: matches_tile_filter(col, tile_filter), map(title, TILES)
    )
    assert [tile for tile, is_match in zip(TILES, results) if is_match] == kept


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("!", "lone"),
        ("A,", "lone"),
        ("(A,!)", "lone"),
        ("(A", "unbalanced"),
        ("A)", "unbalanced"),
        ("A B", "comma"),
    ],
)
def test_malformed_tile_filter_raises_value_error(spark, text, problem):
    with pytest.raises(ValueError, match=problem):
        matches_tile_filter(F.col("title"), [text])


def test_random_tile_filters_match_reference_implementation(applied):
    rng, alphabet = Random(7), "TTEX3^]-&\\["
    titles = ["".join(rng.choices(alphabet, k=9)) for _ in range(60)]

    def generate_item(depth):
        """Return the text of a random filter item and the set of titles it matches."""
        kind = rng.choice(
            ["band", "tile", "not", "not", "group"] if depth else ["band", "tile"]
        )
        if kind == "not":
            text, matches = generate_item(depth - 1)
            return f"!{text}", set(titles) - matches
        if kind == "group":
            members = dict(generate_item(depth - 1) for _ in range(rng.randint(0, 4)))
            return f"({','.join(members)})", set(titles).intersection(*members.values())
        token = "".join(rng.choices(alphabet, k=1 if kind == "band" else 2))
        pattern = ("T.." if kind == "band" else "T") + re.escape(token)
        return token, {text for text in titles if re.search(pattern, text)}

    filters = [dict(generate_item(3) for _ in range(3)) for _ in range(60)]
    results = applied(
        lambda col: F.array(
            *(matches_tile_filter(col, list(items)) for items in filters)
        ),
        titles,
    )
    assert results == [
        [all(text in matches for matches in items.values()) for items in filters]
        for text in titles
    ]


def test_first_failing_filter_item_is_returned(applied):
    titles = ["T11C T11B", "T🛰\nA", "TT1A", "T24E", "T24E T26E", "no tile"]
    assert applied(first_failing_item, titles) == [
        "!B",
        "!A",
        "!A",
        "!(E,!23E,!26E)",
        None,
        None,
    ]


def test_title_prefix_wildcard_matches_any_single_character(applied):
    titles = [
        "S2A_MSIL1C",
        "S2🛰_MSIL1Cx",
        "S2\n_MSIL1C",
        "S2AxMSIL1C",
        "S2_MSIL1C",
        " S2A_MSIL1C",
    ]
    assert (
        applied(lambda col: starts_like(col, "S2?_MSIL1C"), titles)
        == [True] * 3 + [False] * 3
    )
    assert applied(lambda col: starts_like(col, "S2?"), ["S2", "S2A"]) == [False, True]


def test_tile_is_extracted_from_nonstandard_titles(applied):
    nonstandard = [
        title() + "\n",
        " " + title(),
        title(sensed="20210229T000000"),
        title(produced="20210301T235960"),
    ]
    assert applied(tile_of, [*nonstandard, title().lower()]) == ["33XWG"] * 4 + [None]
    assert applied(standard_parts, nonstandard) == [None] * 4
    sensed_at = datetime(2021, 3, 1, 9, 45, 12)
    produced_at = datetime(2021, 3, 1, 12, 3)
    assert applied(standard_parts, [title()]) == [
        ("S2A", "1C", sensed_at, 209, 61, "33XWG", produced_at)
    ]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "boolean",
            {"true": True, "false": False},
            ["", "TRUE", "t", "1", " true", "true\n"],
        ),
        (
            "bigint",
            {"007": 7, "-5": -5, str(2**63 - 1): 2**63 - 1},
            ["", "+5", "1.0", " 1", "1\n", "٣", str(2**63)],
        ),
        (
            "timestamp_ntz",
            {
                "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
                "0001-01-01 00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1),
            },
            [
                "2021-03-14",
                "2021-02-30 00:00:00",
                "2021-03-14T02:30:00",
                "2021-03-14 24:00:00",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_parse_as_type_accepts_only_strict_formats(applied, kind, readable, unreadable):
    values = applied(lambda col: parse_as_type(col, kind), [*readable, *unreadable])
    assert values == [*readable.values()] + [None] * len(unreadable)


def test_parse_json_strict_rejects_malformed_json_and_trailing_content(applied):
    texts = [
        ' {"a":1}\n',
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        "{'a':1}",
        "",
        None,
    ]
    assert (
        applied(lambda col: parse_json_strict(col).isNotNull(), texts)
        == [True] + [False] * 8
    )


def test_midnight_belongs_to_two_search_days(applied):
    timestamps = [datetime(2021, 3, 2), datetime(2021, 3, 2, 0, 0, 0, 1), None]
    days = applied(times.search_days, timestamps, "timestamp_ntz")
    assert days == [[date(2021, 3, 1), date(2021, 3, 2)], [date(2021, 3, 2)], None]


def test_time_arithmetic_ignores_session_time_zone_dst_gap(applied):
    def compute_time_fields(col):
        midnight = times.timestamp_lit(date(2021, 3, 14))
        return F.struct(
            times.floor_time(col, timedelta(hours=1)),
            times.seconds_between(midnight, col),
        )

    timestamps = [datetime(2021, 3, 14, 2, 59, 59, 999999), datetime(2021, 3, 14, 4)]
    assert applied(compute_time_fields, timestamps, "timestamp_ntz") == [
        (datetime(2021, 3, 14, 2), 10799.999999),
        (timestamps[1], 14400),
    ]


def test_checksums_and_locations(applied):
    assert applied(files.checksum_of, [b"", b"abc", None], "binary") == [
        md5(b""),
        md5(b"abc"),
        None,
    ]
    checksums = ["ff", "FF", "Ff", " ff", "ﬀ", None]
    assert applied(lambda col: files.checksums_match(col, F.lit("FF")), checksums) == [
        True
    ] * 3 + [False, False, None]
    locations = applied(
        lambda path: files.store_location("b", path), ["x.zip", "/a//x y", "a/"]
    )
    assert locations == ["b/x.zip", "b/x y", "b/"]


def test_log_template_requires_full_match(applied):
    summaries = [
        f"Storing {rest}"
        for rest in (
            "u#1 at #07",
            "u at #1\n",
            " at #1",
            "u v at #1",
            "u at #1234567890",
        )
    ]
    assert (
        applied(
            lambda col: log_lines.matches_template(col, log_lines.STORING), summaries
        )
        == [True] + [False] * 4
    )
    fields = applied(
        lambda col: F.struct(
            log_lines.extract_upload_uuid(col), log_lines.extract_upload_worker(col)
        ),
        summaries[:1],
    )
    assert fields == [("u#1", 7)]
