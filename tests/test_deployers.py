"""Tests for matching contracts to their deployers, using hand-calculated expected rows."""

from __future__ import annotations

import hashlib

from ledgermill.reports.deployers import contract_deployers
from tests.comparing import assert_rows_equal
from tests.ledgers import utc_datetime, make_tx, write_ledger

NULL_FIELDS = (None,) * 4


def sha256(bytecode: str) -> str:
    return hashlib.sha256(bytecode.encode()).hexdigest()


def make_creation_tx(
    sender: str | None, block_number: int, bytecode: str, **fields
) -> dict:
    return make_tx(
        sender, None, block_number=block_number, input_data=bytecode, **fields
    )


def make_contract(address: str, block_number: int | None, bytecode: str | None) -> dict:
    return {"address": address, "block_number": block_number, "bytecode": bytecode}


def test_deployer_is_resolved_only_for_single_candidate(spark, tmp_path):
    txs = [
        *(
            make_creation_tx("ann", 1, bytecode)
            for bytecode in ("0xa1", "0xa1", "0xa2")
        ),
        make_creation_tx("bob", 2, "0xb1"),
        make_creation_tx("scammer", 3, "0xc1"),
        make_creation_tx(None, 3, "0xc1"),
        make_creation_tx("bob", 4, "0x"),
        make_creation_tx("bob", 5, "0xd1", tx_hash="moved"),
        make_creation_tx("bob", 6, "0xd1", tx_hash="moved", loaded_at=utc_datetime(1)),
        make_tx("scammer", "ann", 1),
        make_tx("scammer", "bob", 0),
        make_tx("scammer", "bob", 5, tx_hash="corrected"),
        make_tx("scammer", "bob", None, tx_hash="corrected", loaded_at=utc_datetime(1)),
    ]
    contracts = [
        *(
            make_contract("two codes", 1, bytecode)
            for bytecode in ("0xa1", "0xa1", "0xa2", "0x", None)
        ),
        make_contract("clone", 1, "0xa1"),
        make_contract("honest", 2, "0xb1"),
        make_contract("listed", 3, "0xc1"),
        make_contract("disputed", 1, "0xa1"),
        make_contract("disputed", 2, "0xb1"),
        make_contract("destroyed", 4, "0x"),
        make_contract("abandoned", 5, "0xd1"),
        make_contract("old", None, "0xa1"),
    ]
    listings = [
        {"scam_id": "1", "address": address} for address in ("scammer", "scammer", None)
    ]
    tables = {
        "ledger_txs": txs,
        "ledger_contracts": contracts,
        "scam_listings": listings,
    }
    expected = [
        ("two codes", 1, "ann", min(sha256("0xa1"), sha256("0xa2")), 2, True),
        ("clone", 1, "ann", sha256("0xa1"), 2, True),
        ("honest", 1, "bob", sha256("0xb1"), 1, False),
        ("listed", 1, "scammer", sha256("0xc1"), 1, True),
        ("disputed", 2, *NULL_FIELDS),
        *((address, 0, *NULL_FIELDS) for address in ("destroyed", "abandoned", "old")),
    ]
    assert_rows_equal(
        contract_deployers(spark, write_ledger(tmp_path, **tables)), expected
    )


def test_counts_all_candidates_in_block_with_many_deployments(spark, tmp_path):
    addresses = list(map(str, range(20_000)))
    txs = [make_creation_tx(address, 1, "0xa1") for address in addresses]
    contracts = [make_contract(address, 1, "0xa1") for address in addresses]
    ledger = write_ledger(tmp_path, ledger_txs=txs, ledger_contracts=contracts)
    assert_rows_equal(
        contract_deployers(spark, ledger),
        [(address, 20_000, *NULL_FIELDS) for address in addresses],
    )
