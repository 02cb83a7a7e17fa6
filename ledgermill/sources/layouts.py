"""Schemas for transactions, blocks, contracts and scams, with fields in export order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from ledgermill.functions.numbers import WEI


@dataclass(frozen=True)
class Layout:
    """The positional schema of an export, with its table name and single-file name.

    A line is a header if every field in ``header_fields`` equals its column name.
    ``checked_fields`` lists the numeric fields that reports require, in the order their validation
    errors are reported.
    """

    export: str
    single_file: str
    types: Mapping[str, str]
    header_fields: tuple[str, ...]
    checked_fields: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return list(self.types)

    @property
    def width(self) -> int:
        return len(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


HASH_COLUMNS = (
    "sha3_uncles",
    "logs_bloom",
    "transactions_root",
    "state_root",
    "receipts_root",
)

TRANSACTION = Layout(
    export="tx_lines",
    single_file="transactions.csv",
    types={
        "tx_hash": "string",
        "nonce": "bigint",
        "block_hash": "string",
        "block_number": "bigint",
        "tx_index": "bigint",
        "from_address": "string",
        "to_address": "string",
        "value": WEI,
        "gas": "bigint",
        "gas_price": WEI,
        "input_data": "string",
        "block_timestamp": "bigint",
        "max_fee": WEI,
        "max_tip": WEI,
        "tx_type": "bigint",
    },
    header_fields=("to_address", "value", "gas", "gas_price", "block_timestamp"),
    checked_fields=("block_timestamp", "value", "gas", "gas_price"),
)

BLOCK = Layout(
    export="block_lines",
    single_file="blocks.csv",
    types={
        "block_number": "bigint",
        "block_hash": "string",
        "parent_hash": "string",
        "seal_nonce": "string",
        **dict.fromkeys(HASH_COLUMNS, "string"),
        "miner": "string",
        "difficulty": WEI,
        "total_difficulty": WEI,
        "size": "bigint",
        "extra_data": "string",
        "gas_limit": "bigint",
        "gas_used": "bigint",
        "block_timestamp": "bigint",
        "declared_txs": "bigint",
        "base_fee": WEI,
    },
    header_fields=(*HASH_COLUMNS, "miner", "size"),
    checked_fields=("size",),
)

CONTRACT = Layout(
    export="contract_lines",
    single_file="contracts.csv",
    types={
        "address": "string",
        "bytecode": "string",
        "selectors": "array<string>",
        "is_token": "boolean",
        "is_collectible": "boolean",
        "block_number": "bigint",
    },
    header_fields=("address",),
)

SCAM = Layout(
    export="scam_lines",
    single_file="scams.csv",
    types=dict.fromkeys(
        (
            "scam_id",
            "scam_name",
            "url",
            "coin",
            "category",
            "subcategory",
            "address",
            "status",
        ),
        "string",
    ),
    header_fields=("scam_id", "category", "address"),
)

LAYOUTS = (TRANSACTION, BLOCK, CONTRACT, SCAM)
