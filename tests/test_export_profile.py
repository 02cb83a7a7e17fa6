"""Tests for export field profiling. All input lines, including malformed ones, are synthetic."""

from __future__ import annotations

import json

import pytest

from ledgermill.cli import main
from ledgermill.plans.export_profile import profile_fields
from ledgermill.sources.layouts import CONTRACT
from ledgermill.sources.records import get_configured_header
from tests.comparing import assert_rows_equal
from tests.ledgers import make_dataframe
from tests.small_exports import write_sample_exports

HEADER = "A,B,C,D,E,F"
LINES = [
    *[f" 7,1e3,é😀,{'x' * 40}a,,{2**63}"] * 2,
    f'+7,0x5f,"",{"x" * 40}b,,{2**63 - 1}',
    '1,"2,3",4,5,6,7',
    "",
]
EXPECTED_COLUMN_STATS = [
    (3, 0, 3, 3, 2, 6, 2),
    (3, 0, 0, 2, 2, 10, 4),
    (3, 0, 0, 0, 2, 6, 2),
    (3, 0, 0, 0, 2, 123, 41),
    (3, 3, 0, 0, 1, 0, 0),
    (3, 0, 1, 3, 2, 57, 19),
]


@pytest.mark.parametrize("header", [HEADER, None])
def test_profiles_fields_with_custom_or_default_header(spark, header):
    names = header.split(",") if header else CONTRACT.names
    lines_df = make_dataframe(
        spark, "line string", zip([",".join(names), *LINES, ",".join(names)])
    )
    expected = [
        ("contract_lines", index, names[index], *stats)
        for index, stats in enumerate(EXPECTED_COLUMN_STATS)
    ]
    assert_rows_equal(profile_fields(lines_df, CONTRACT, header), expected)


def test_header_only_input_returns_zeros_and_wrong_field_count_raises(spark):
    lines_df = make_dataframe(spark, "line string", [(HEADER,)])
    expected = [
        ("contract_lines", index, name, *[0] * 7) for index, name in enumerate("ABCDEF")
    ]
    assert_rows_equal(profile_fields(lines_df, CONTRACT, HEADER), expected)
    with pytest.raises(ValueError, match="6 fields"):
        profile_fields(lines_df, CONTRACT, "A,B")


def test_cli_writes_profile_with_configured_field_names(spark, tmp_path):
    write_sample_exports(tmp_path / "in")
    (tmp_path / "in/contract_lines").mkdir(exist_ok=True)
    (tmp_path / "in/contract_lines/other.csv").write_text(
        f"{HEADER}\n0xff,,,,,12\n{HEADER}\n"
    )
    path_args = [
        "--data-dir",
        (tmp_path / "in").as_uri(),
        "--output-dir",
        tmp_path.as_uri(),
    ]
    main(["export_profile_job", *path_args, "--header", "contract_lines", HEADER])
    files = tmp_path.glob("export_profile_job_*/profile/*/*.json")
    rows = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert len(rows) == 48
    assert [row["total_length"] for row in rows if row["field_name"] == "F"] == [2]
    assert get_configured_header(spark, CONTRACT) is None
