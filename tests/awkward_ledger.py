"""Generate a small random ledger from edge-case values that commonly break queries.

All data is synthetic, including the deliberately corrupted lines and uploads. It covers nulls,
duplicates, ties, empty and non-ASCII strings, amounts of up to 36 digits, boundary timestamps,
and key skew: one address and one block account for a third of the transactions.
"""

from __future__ import annotations

import csv
import io
import json
from random import Random

from ledgermill.sources.layouts import (
    BLOCK,
    CONTRACT,
    HASH_COLUMNS,
    SCAM,
    TRANSACTION,
    Layout,
)
from tests.ledgers import utc_datetime, make_line_rows

_NEW_YEAR_1995 = 788_918_400
_HOUR, _DAY = 3_600, 86_400
_OFFSETS = (-_DAY, -1, 0, 1, 899, 900, 1_800, 3_601, _DAY, 7 * _DAY, 7 * _DAY + 1)
_PERIODS = (0, 0, 31 * _DAY, 200 * _DAY, 380 * _DAY)

# U+FF5A sorts before U+1F600 by code point, but after it in UTF-16.
_EDGE_CASE_ADDRESSES = (
    "",
    " ",
    "0xA1",
    " 0xa1 ",
    "0xa1\t",
    "0xÉ",
    "0xé",
    "ｚ",
    "😀",
    'a"b\\',
    "address",
)
_ADDRESSES = (*(f"0x{n:x}" for n in range(0xA0, 0xB8)), *_EDGE_CASE_ADDRESSES)
_VALUES = (
    0,
    1,
    19,
    20,
    21,
    22,
    10**19 - 1,
    10**19,
    105 * 10**17,
    105 * 10**17 + 1,
    10**33 + 7,
)
_PRICES = (0, 1, 9, 10, 11, 100, 10**20, 10**20 + 1, 10**21 + 10)
_CATEGORIES = (
    "Phishing",
    "Phishing",
    "Scamming",
    "Fake ICO",
    "phishing",
    "Phishing ",
    "",
)
_URLS = (
    "https://www.One.test/x",
    "http://one.test:80",
    "ftp://WWW.www.two.test?a://b",
    "x://www.two.test#",
    "one.test",
    "://",
    "http://www./",
    "http://É.test",
    "http://é.test",
)
_EDGE_CASE_NUMBERS = (
    *(
        "",
        "null",
        "NaN",
        "Infinity",
        "0x5f3a",
        "1_000",
        "12 500",
        "+",
        ".",
        "e5",
        "1e",
        "5d",
        "٣",
    ),
    *(
        "\x0b7",
        "\u00a07",
        "9" * 41,
        "1e38",
        "7.0",
        "7.",
        ".5",
        "2.5",
        "2E3",
        "1.5e+18",
        "4e-1",
    ),
)
_EDGE_CASE_BODIES = (
    *("", "[]", " [ ]\n", "null", "{}", "[1]", '[["a"]]', '[["a", 1, 2]]', "[[1, 1]]"),
    *(
        '[["a", "1"]]',
        '[["a", 1]] x',
        '[["a", 1]][]',
        '[["a", 1], ["b", 2]',
        "[['a', 1]]",
    ),
    *(
        '[["a", 01]]',
        '[["a", null]]',
        '[["a", [1, true]]]',
        '[["a", [[1]]]]',
        '[["a", []]]',
    ),
    *(
        '[["a", ["ct", 1, "x"]]]',
        '[["a", [1, "x", "y", -2.5E+3]]]',
        '[["2020-01", [1, 2.5]]]',
    ),
    '[["2020-01", [1, 2]], ["2020-02", ["1", 2]]]',
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine tables, keyed by table name."""
    random = Random(seed)
    txs, blocks, contracts, scams = (
        generate(random)
        for generate in (_generate_transactions, _blocks, _contracts, _scams)
    )
    return {
        "ledger_txs": txs,
        "ledger_blocks": blocks,
        "ledger_contracts": contracts,
        "scam_listings": scams,
        "tx_lines": _generate_export_lines(
            random, TRANSACTION, _generate_transactions(random, first_hash=300)
        ),
        "block_lines": _generate_export_lines(random, BLOCK, blocks),
        "contract_lines": _generate_export_lines(random, CONTRACT, contracts),
        "scam_lines": _generate_export_lines(
            random, SCAM, scams[::2] + _scams(random)[::2]
        ),
        "old_uploads": _generate_uploads(random),
    }


def _inject_nulls(random: Random, row: dict, *required_columns: str) -> dict:
    return {
        name: None if name not in required_columns and random.random() < 0.07 else value
        for name, value in row.items()
    }


def _inject_duplicates(random: Random, rows: list) -> list:
    rows = rows + random.choices(rows, k=len(rows) // 8)
    random.shuffle(rows)
    return rows


def _random_timestamp(random: Random) -> int:
    return _NEW_YEAR_1995 + random.choice(_PERIODS) + random.choice(_OFFSETS)


def _random_address(random: Random, hot_key: str) -> str:
    return hot_key if random.random() < 1 / 3 else random.choice(_ADDRESSES)


def _generate_transactions(random: Random, first_hash: int = 0) -> list[dict]:
    rows = {}
    for _ in range(700):
        timestamp = _random_timestamp(random)
        lag = random.choice(
            (-0.5, 0, _HOUR, _HOUR + 0.001, _HOUR + 1, _DAY, _DAY + 1, 40 * _DAY)
        )
        addresses = [_random_address(random, "0xa0"), _random_address(random, "0xa1")]
        random.shuffle(addresses)
        row = {
            "tx_hash": f"0x{first_hash + random.randrange(900):x}",
            "nonce": random.choice(
                (random.randrange(12), 2**14 - 1, 2**14, 2**28 + 1, 2**63 - 1)
            ),
            "block_hash": f"0xb{0 if random.random() < 1 / 3 else random.randrange(70)}",
            "block_number": 1,
            "from_address": addresses[0],
            "to_address": addresses[1],
            "value": random.choice(_VALUES) if random.random() < 0.99 else 10**35 + 1,
            "gas": random.choice((0, 21_000, 10**9)),
            "gas_price": random.choice(_PRICES),
            "input_data": random.choice(
                ("", "0x", "0x0000000", "0x00000001", "0x00000002ff", "😀" * 11)
            ),
            "block_timestamp": timestamp,
            "loaded_at": utc_datetime(timestamp + lag),
        }
        required_columns = ("tx_hash", "block_hash", "block_number", "loaded_at")
        rows[row["tx_hash"], row["loaded_at"]] = _inject_nulls(
            random, row, *required_columns
        )
    return _inject_duplicates(random, list(rows.values()))


def _blocks(random: Random) -> list[dict]:
    rows = []
    for n in random.sample(range(80), 72):
        row = {
            "block_number": n
            + random.choice((0, 0, 0, -1))
            + 1
            + (2**62 if n > 70 else 0),
            "block_hash": f"0xb{n}",
            "parent_hash": f"0xb{random.choice((n - 1, n - 1, n - 1, n - 2, n - 3, 5))}",
            **{
                name: random.choice(("", "0", "0x", "0x00f0", "000f", " 0x😀0"))
                for name in HASH_COLUMNS
            },
            "miner": random.choice(("0xa0", "0xa1", *_EDGE_CASE_ADDRESSES)),
            "difficulty": random.choice(_VALUES),
            "size": random.choice((0, 500, 500, 1_000)),
            "gas_limit": random.choice((0, 100)),
            "gas_used": random.randrange(100),
            "block_timestamp": _random_timestamp(random),
            "declared_txs": random.randrange(10),
        }
        rows.append(_inject_nulls(random, row, "block_number", "block_hash"))
    return _inject_duplicates(random, rows)


def _contracts(random: Random) -> list[dict]:
    selectors = [f"0x{n:08x}" for n in range(10)] + ["none", "", None]
    addresses = ("0xa0", *_ADDRESSES[12:], *(f"0xc{n}" for n in range(40)))
    rows = [
        {
            "address": random.choice(addresses),
            "bytecode": random.choice(
                ("", "0x", "0x60", "0x60ab", "0x60AB", "0x" + "ab" * 30_000)
            ),
            "selectors": random.choices(
                selectors, k=random.choice((0, 1, 1, 5, 14, 25))
            ),
            "is_token": random.random() < 0.5,
            "is_collectible": random.random() < 0.5,
            "block_number": random.randrange(80),
        }
        for _ in range(70)
    ]
    return _inject_duplicates(
        random, [_inject_nulls(random, row, "address") for row in rows]
    )


def _scams(random: Random) -> list[dict]:
    addresses = (
        *_ADDRESSES[2:9],
        *_EDGE_CASE_ADDRESSES[:7],
        *(f"0xd{n}" for n in range(20)),
    )
    rows = [
        {
            "scam_id": str(random.randrange(1, 45)),
            "scam_name": random.choice(
                ("free gift", "free gift", 'the "real", one', "")
            ),
            "url": random.choice((*_URLS, *(f"http://{n}.test" for n in range(60)))),
            "category": random.choice(_CATEGORIES),
            "address": "0xa1" if random.random() < 1 / 3 else random.choice(addresses),
            "status": random.choice(("Active", "active", "Offline", "")),
        }
        for _ in range(60)
    ]
    return _inject_duplicates(
        random, [_inject_nulls(random, row, "scam_id") for row in rows]
    )


def _generate_export_lines(
    random: Random, layout: Layout, rows: list[dict]
) -> list[dict]:
    header = ",".join(layout.names)
    lines = [header, header.upper(), header + ",", "", "," * (layout.width - 1)]
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            _format_field(random, row.get(name)) for name in layout.names
        )
        line = buffer.getvalue()
        malformed_lines = (
            line[: len(line) // 2],
            line + ",",
            '"' + line,
            f'"a,b"{line}',
            line + line,
        )
        lines.append(random.choice(malformed_lines) if random.random() < 0.1 else line)
    return make_line_rows(_inject_duplicates(random, lines))


def _format_field(random: Random, value) -> str:
    if isinstance(value, bool):
        return random.choice((str(value), str(value).upper(), "yes", " true"))
    if isinstance(value, int) and random.random() < 0.15:
        return random.choice(
            (
                f"+{value}",
                f"00{value}",
                f" {value}\t",
                random.choice(_EDGE_CASE_NUMBERS),
            )
        )
    if isinstance(value, list):
        return ",".join(item or "" for item in value)
    return "" if value is None else str(value)


def _generate_uploads(random: Random) -> list[dict]:
    file_names = (
        "categories.txt",
        "listings.txt",
        "gas.txt",
        "prices.txt",
        "counts.csv",
        "xgas.txt",
        "",
    )
    timestamps = (
        *("01-02-2023_00:00:00", "31-01-2023_23:59:59", "29-02-2024_12:00:00"),
        *("31-12-1994_12:00:00", "29-02-2023_12:00:00", "01-13-2023_00:00:00"),
        *("01-01-2023_24:00:00", "1-01-2023_00:00:00", "01-02-2023_00:00:00 copy"),
    )
    bodies_by_path = {}
    for _ in range(260):
        file_name = random.choice(file_names)
        prefix = random.choice(("a/", "a/", "/", "a/b/", "")) + random.choice(
            ("gas", "scams1", "", "$1")
        )
        body = (
            random.choice(_EDGE_CASE_BODIES)
            if random.random() < 0.5
            else _generate_upload_body(random, file_name)
        )
        bodies_by_path[f"{prefix}{random.choice(timestamps)}/{file_name}"] = body
    return [
        {"object_path": path, "body": body} for path, body in bodies_by_path.items()
    ]


def _generate_upload_body(random: Random, file_name: str) -> str:
    texts = (
        "2020-01",
        "1994-12",
        "2020-13",
        "2020-1",
        "",
        " x ",
        'a,"b"\\',
        "two\r\nlines",
        "é«»",
        "ct",
    )
    records = []
    for _ in range(random.randrange(1, 5)):
        total = random.choice((0, -3, 9e-05, 2.1e19, 10**25, 0.1 + 0.2))
        value = [total, random.choice((0, 3, 2**62))]
        values_by_file = {
            "categories.txt": [random.choice(texts), *value],
            "counts.csv": total,
        }
        records.append([random.choice(texts), values_by_file.get(file_name, value)])
    return json.dumps(
        records, ensure_ascii=random.random() < 0.5, indent=random.choice((None, 1))
    )
