"""Test comparison of uploaded results across runs. The malformed uploads are synthetic."""

from __future__ import annotations

from ledgermill.plans.old_uploads import compare_reruns
from tests.comparing import assert_rows_equal
from tests.ledgers import make_dataframe


def test_each_upload_is_compared_with_previous_valid_upload(spark):
    # The first date (1994-12-31) does not exist in the session time zone.
    first_path = "b/job131-12-1994_23:59:59/a.txt"
    second_path = "b/job101-01-1995_00:00:00/a.txt"
    unchanged_path = "b/job101-01-2021_00:00:00/a.txt"
    empty_path = "b/job101-01-2022_00:00:00/a.txt"
    revised_body = '[["m",[1e3,3]],["m",["x",5]],["new",1],["new",2],["z",-0.0]]'
    body_by_path = {
        first_path: '[["m",[1000,2]],["gone",[7,"ct"]],["m",["x",5]],["z",0]]',
        second_path: revised_body,
        "b/job101-01-2020_00:00:00/a.txt": '[["m",[9',
        "b/job131-02-2020_00:00:00/a.txt": "[]",
        "other/job102-01-2020_00:00:00/a.txt": "[]",
        "b/job102-01-2020_00:00:00/b.txt": '[["m",1]]',
        unchanged_path: revised_body,
        empty_path: "[]",
    }
    removed = [
        ("m", "", 1, 1000.0),
        ("m", "", 2, 3.0),
        ("m", "x", 1, 5.0),
        ("new", "", 1, 2.0),
    ]
    removed.append(("z", "", 1, 0.0))
    expected = [
        (second_path, "m", "", 2, first_path, "changed", 2.0, 3.0),
        (second_path, "gone", "", 1, first_path, "removed", 7.0, None),
        (second_path, "new", "", 1, first_path, "added", None, 2.0),
        *(
            (empty_path, *key, unchanged_path, "removed", value, None)
            for *key, value in removed
        ),
    ]
    uploads = make_dataframe(
        spark, "object_path string, body string", body_by_path.items()
    )
    assert_rows_equal(compare_reruns(uploads), expected)
