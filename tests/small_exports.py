"""Four sample CSV exports, small enough to verify every report by hand.

All records, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

from pathlib import Path

from ledgermill.sources.layouts import BLOCK, CONTRACT, SCAM, TRANSACTION

# t1 and t2 straddle a UTC month boundary; t2 and t4 overflow int64; t5 creates a contract;
# t7 has an invalid timestamp; t8 has too few fields; t9 has a quoted comma; t10 has an invalid
# value and gas but a valid gas price.
TX_LINES = """\
t1,,,,,,0xaa,1000000000000000000,21000,10,,1514764799,,,
t2,,,,,,0xaa,20000000000000000000,60000,20,,1514764800,,,
t3,,,,,,0xbb,3000000000000000000,30000,30,,1514851200,,,
t4,,,,,,0xcc,12000000000000000000,21000,40,,1514937600,,,
t5,,,,,,,0,90000,50,,1515024000,,,
t6,,,,,,0xdd,9000000000000000,21000,60,,1517443200,,,
t7,,,,,,0xaa,5,21000,10,,oops,,,
t8,,,,,,0xaa,5,21000,10,,1514764800
t9,"x,y",,,,,0xaa,5,21000,10,,1514764800,,,
t10,,,,,,0xaa,bad,bad,80,,1517443201,,,
"""

CONTRACT_LINES = """\
0xaa,,,,,
0xbb,,,,,
0xbb,,,,,
0xee,,,,,
0xcc,,"f1,f2",,,
"""

SCAM_LINES = """\
1,,,,Phishing,,0xaa,
1,,,,Phishing,,0xbb,
2,,,,Scamming,,0xcc,
3,,,,Phishing,,0xbb,
4,,,,Fake ICO,,0xdd,
5,,,,Scamming,,0xAA,
6,,,,Scamming
"""

BLOCK_LINES = """\
0,,,,0xab,0xabcdef01,0xab,0xab,0xab,0x01,,,500,,,,,,
1,,,,0xab,0xabcdef01,0xab,0xab,0xab,0x02,,,700,,,,,,
2,,,,0xab,0xabcdef01,0xab,0xab,0xab,0x01,,,200,,,,,,
3,,,,0xab,0xabcdef01,0xab,0xab,0xab,0x03,,,n/a,,,,,,
"""


def write_sample_exports(data_dir: Path, single_files: bool = False) -> str:
    exports = (
        (TRANSACTION, TX_LINES),
        (CONTRACT, CONTRACT_LINES),
        (SCAM, SCAM_LINES),
        (BLOCK, BLOCK_LINES),
    )
    for layout, lines in exports:
        path = data_dir / (
            layout.single_file if single_files else f"{layout.export}/export.csv"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(",".join(layout.names) + "\n" + lines)
    return str(data_dir)
