"""Test reading exports from text files and from an object store."""

from __future__ import annotations

import gzip

import pytest

from ledgermill.sources.exports import read_numbered_lines
from ledgermill.sources.layouts import TRANSACTION
from ledgermill.sources.object_store import ObjectStoreConfig, list_export_files
from ledgermill.sources.uploads import read_uploads
from tests.comparing import assert_rows_equal
from tests.settings import session_settings
from tests.small_exports import write_sample_exports


@pytest.mark.parametrize("split_bytes", ["128m", "200"])
def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, split_bytes):
    files = {
        "a.csv": range(5),
        "b.csv.gz": range(5, 100),
        "c+d e%.csv": range(100, 400),
    }
    export_dir = tmp_path / TRANSACTION.export
    export_dir.mkdir()
    for name, indices in files.items():
        content = "".join(f"line {n}\r\n" for n in indices).encode()
        (export_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = [
        (n + 1, name, f"line {n}") for name, indices in files.items() for n in indices
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(
            read_numbered_lines(spark, str(tmp_path), TRANSACTION), expected
        )


def test_file_listing_includes_line_and_byte_counts(spark, tmp_path):
    write_sample_exports(tmp_path)
    (tmp_path / "scam_lines" / "extra.csv").write_text("é\n\n \nlast", encoding="utf-8")
    listing = list_export_files(
        spark, tmp_path.as_uri(), ObjectStoreConfig("store.example")
    )
    assert listing.count() == 5
    assert_rows_equal(
        listing.where("file_name = 'extra.csv'"), [("scam_lines", "extra.csv", 4, 1, 7)]
    )


def test_byte_count_includes_byte_order_mark(spark, tmp_path):
    write_sample_exports(tmp_path)
    (tmp_path / "scam_lines" / "a %.csv").write_bytes("\ufeffabc\n".encode())
    (tmp_path / "scam_lines" / "b.csv.gz").write_bytes(
        gzip.compress("\ufeff\r\n\r\n".encode())
    )
    listing = list_export_files(spark, str(tmp_path)).where("file_name != 'export.csv'")
    assert_rows_equal(
        listing.drop("export_name"), [("a %.csv", 1, 0, 6), ("b.csv.gz", 2, 1, 3)]
    )


def test_reads_old_uploads_from_timestamped_directories(spark, tmp_path):
    object_path = "my desk/gas01-02-2023_10:00:00/gas.txt"
    body = '[["2020-01", [3, 1]]]\n'
    upload_file = tmp_path / "old_uploads" / object_path
    upload_file.parent.mkdir(parents=True)
    upload_file.write_text(body)
    upload_file.with_name("100% empty+.txt").touch()
    empty_upload = (object_path.replace("gas.txt", "100% empty+.txt"), "")
    assert_rows_equal(
        read_uploads(spark, str(tmp_path)), [(object_path, body), empty_upload]
    )


def test_object_store_config_sets_per_bucket_hadoop_properties(spark):
    session = spark.newSession()
    ObjectStoreConfig("store.example", 9000).attach(session, "s3a://ledger/exports")
    ObjectStoreConfig(path_style_access=False, tls=False).attach(
        session, "s3a://results"
    )
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    assert dict(hadoop_conf.getPropsWithPrefix("fs.s3a.bucket.")) == {
        "ledger.endpoint": "store.example:9000",
        "ledger.path.style.access": "true",
        "ledger.connection.ssl.enabled": "true",
        "results.path.style.access": "false",
        "results.connection.ssl.enabled": "false",
    }


def test_rejects_embedded_credentials_without_leaking_them(spark):
    # The key and secret are dummy values.
    for invalid_call in (
        lambda: ObjectStoreConfig("key:hush@store.example"),
        lambda: ObjectStoreConfig().attach(spark, "s3a://key:hush/hush@ledger/exports"),
    ):
        with pytest.raises(ValueError) as exc_info:
            invalid_call()
        assert "hush" not in str(exc_info.value)
