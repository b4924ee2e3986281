"""Landing-folder ingest on files made up for the test in a fresh folder."""

import collections
import os
import tempfile

import pytest

from tillbook.sources import landing

SALE_HEADER = "TransactionID,OrderDate,ProductID,CustomerID,StoreID,Quantity,UnitPrice,DiscountPct,ReturnDate,ReturnFlag,ShipCost"


def write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture()
def folder():
    root = tempfile.mkdtemp(prefix="tillbook-landing-")
    # Made-up exports: a UTF-8 and a latin-1 file with the same name text,
    # quoting edge cases, an empty file, a partial export and a colliding name.
    write(root, "a/sales_1.csv", (SALE_HEADER + '\nT1,2024-01-01,P1,C1,S1,1,"1,5",NA,,N,\n'
                                  'T2,2024-01-02,P2,C2,S2,2,3.5,0.1,2024-01-05,Y,2.5\n').encode("utf-8"))
    write(root, "a/notes.txt", b"not a csv\n")
    write(root, "b/_partial_1.csv", (SALE_HEADER + "\nT3,2024-02-01,P1,C1,S1,1,2,0,,N,\n").encode("utf-8"))
    write(root, "b/people_utf8.csv", "CustomerID,Name\nC1,José\n".encode("utf-8"))
    write(root, "c/people_latin.csv", "CustomerID,Name\nC1,José\n".encode("latin-1"))
    write(root, "c/quotes.csv", b'Id,Text\n1,"say ""hi"""\n2,"two\nlines"\n3,\n')
    write(root, "c/empty.csv", b"")
    write(root, "c/Store List.csv", b"StoreID,City\nS1,X\n")
    write(root, "d/sales_1.csv", (SALE_HEADER + "\n").encode("utf-8"))
    return root


def test_discover_includes_partial_and_skips_txt(spark, folder):
    found = sorted(r.file_path for r in landing.discover_csv(spark, folder).collect())
    assert found == ["a/sales_1.csv", "b/_partial_1.csv", "b/people_utf8.csv", "c/Store List.csv",
                     "c/empty.csv", "c/people_latin.csv", "c/quotes.csv", "d/sales_1.csv"]


def test_missing_root_is_an_error(spark, folder):
    with pytest.raises(FileNotFoundError):
        landing.discover_csv(spark, os.path.join(folder, "nope"))


def test_empty_root_gives_nothing(spark):
    assert landing.discover_csv(spark, tempfile.mkdtemp(prefix="tillbook-empty-")).count() == 0


def test_encoding_fallback_reads_the_same_text(spark, folder):
    rows = {r.file_path: r for r in landing.encoding_report(landing.discover_csv(spark, folder)).collect()}
    assert rows["b/people_utf8.csv"].encoding == "utf-8"
    assert rows["c/people_latin.csv"].encoding == "latin-1"
    assert rows["b/people_utf8.csv"].n_chars == rows["c/people_latin.csv"].n_chars
    assert rows["c/empty.csv"].n_chars == 0 and rows["c/empty.csv"].encoding == "utf-8"
    assert rows["c/quotes.csv"].first_line == "Id,Text"


def test_sale_lines_parse_quotes_and_nulls(spark, folder):
    rows = {r.TransactionID: r for r in landing.sale_lines(landing.discover_csv(spark, folder)).collect()}
    assert set(rows) == {"T1", "T2", "T3"}
    assert rows["T1"].UnitPrice is None  # "1,5" is not a number
    assert rows["T1"].DiscountPct is None and rows["T1"].ReturnDate is None
    assert rows["T2"].ShipCost == 2.5 and rows["T2"].ReturnDate == "2024-01-05"
    assert rows["T3"].file_path == "b/_partial_1.csv"
