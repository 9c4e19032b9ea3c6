from datetime import date, datetime

import pytest

from scenelake.operators import access
from scenelake.schemas import Table
from scenelake.sources.literals import create_local_df

SAMPLE_TABLE = Table.of(
    "things", id="bigint", at="timestamp_ntz", day="date", flag="boolean", note="string"
)


@pytest.fixture(scope="module")
def things(spark):
    rows = [
        (1, datetime(2021, 3, 1), date(2021, 3, 1), True, "a"),
        (2, datetime(2021, 3, 1, 12), date(2021, 3, 1), False, "A"),
        (3, datetime(2021, 3, 2), date(2021, 3, 2), True, ""),
        (4, None, None, None, None),
    ]
    return create_local_df(
        spark, SAMPLE_TABLE, (dict(zip(SAMPLE_TABLE.columns, row)) for row in rows)
    )


def ids(df):
    return [row["id"] for row in df.collect()]


@pytest.mark.parametrize(
    ("where", "expected"),
    [
        ({}, [1, 2, 3, 4]),
        ({"note": "a"}, [1]),
        ({"note": None}, [4]),
        ({"flag": False}, [2]),
        ({"day": date(2021, 3, 1)}, [1, 2]),
        ({"at.ge": date(2021, 3, 1), "at.le": date(2021, 3, 2)}, [2]),
        (
            {"at.gte": date(2021, 3, 1), "at.lte": date(2021, 3, 2), "flag": True},
            [1, 3],
        ),
        ({"at.gte": "2021-03-01 12:00:00"}, [2, 3]),
        ({"id.gte": None}, []),
    ],
)
def test_filters_by_predicate_map(things, where, expected):
    assert ids(access.find_all(things, where, "id")) == expected
    assert access.exists(things, where) == bool(expected)


@pytest.mark.parametrize(
    ("request_", "message"),
    [
        ({"where": {"nope": 1}}, "unknown column 'nope'"),
        ({"where": {"id.gt": 1}}, "unknown suffix 'gt'"),
        ({"where": {"id.gte.x": 1}}, "unknown suffix"),
        ({"order_by": "nope"}, "unknown column"),
        ({"order_by": [("id", "down")]}, "unknown direction"),
        ({"columns": ["nope"]}, "unknown column"),
    ],
)
def test_rejects_unknown_column_suffix_or_sort_direction(things, request_, message):
    with pytest.raises(ValueError, match=message):
        access.find_all(things, **request_)


def test_nulls_sort_as_the_greatest_value(things):
    assert ids(access.find_all(things, order_by="at")) == [1, 2, 3, 4]
    assert ids(
        access.find_all(things, order_by=[("day", "desc"), "note"], columns=["id"])
    ) == [4, 3, 2, 1]
    assert ids(access.find_first(things, {"flag": True}, [("at", "desc")])) == [3]
    assert ids(access.find_first(things, {"id": 9})) == []


def test_ranks_by_unselected_column(things):
    ranked_df = access.find_ranked(things, {}, [("note", "desc")], ["id"])
    assert sorted(ranked_df.collect()) == [(1, 4), (2, 1), (3, 2), (4, 3)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("start", "size"),
    [(0, 0), (0, 30), (9_970, 30), (10_000, 30), (11_990, 30), (12_000, 30)],
)
def test_pagination_has_no_gaps_or_overlaps_at_small_and_large_offsets(
    spark, start, size
):
    page_df = access.paginate(spark.range(12_000), [("id", "desc")], start, size)
    expected = [
        (index, 11_999 - index, 12_000)
        for index in range(start, min(start + size, 12_000))
    ]
    assert sorted(page_df.collect()) == expected
