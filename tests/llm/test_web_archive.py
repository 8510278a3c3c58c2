import glob
import zipfile

import pyarrow.fs as pafs
import pytest

from starkit.llm.web_archive import payload_digest, read_packages, write_packages, zip_members


@pytest.mark.parametrize("revisit_from", [0, 4])
def test_round_trip(spark, tmp_path, revisit_from):
    # Rows made up for the tests.
    rows = [(3, "http://a/3", "same"), (2, "http://a/2\n", "same"), (5, None, "é\r\n\r\nother"), (6, "u", None), (7, "u", ""),
            (None, "u", "same"), (8, "u", "x" * 300_000), (2, "http://a/2", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "packages")
    write_packages(pages, folder, revisit_from=revisit_from, package_bytes=100)
    found = read_packages(spark, folder, request_bytes=200).collect()
    assert sorted((str(r.record_id), r.payload_bytes, r.payload_digest) for r in found) == sorted(
        (str(i), len((t or "").encode()), payload_digest((t or "").encode())) for i, _, t in rows)
    first = {"same": 2, "": 6 if revisit_from == 0 else None}
    for r in found:
        text = next(t or "" for i, _, t in rows if i == r.record_id)
        again = first.get(text) not in (None, r.record_id)
        assert (r.record_type, r.refers_to) == (("revisit", first[text]) if again else ("response", None))
        assert r.payload == (None if again else text.encode())
    for path in glob.glob(f"{folder}/*.txt"):
        assert zipfile.ZipFile(path).testzip() is None


def test_empty_table(spark, tmp_path):
    write_packages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_packages(spark, str(tmp_path / "none")).count() == 0


def test_zip64_directory(tmp_path):
    path = str(tmp_path / "many.zip")
    with zipfile.ZipFile(path, "w") as package:
        with package.open("large", "w", force_zip64=True) as member:
            member.write(b"content")
        for i in range(66_000):
            package.writestr(f"{i}", b"")
        package.comment = b"PK\x05\x06 in a comment"
    with pafs.LocalFileSystem().open_input_file(path) as file:
        members = zip_members(file)
        assert len(members) == 66_001 and file.read_at(members[0].size, members[0].start) == b"content"
