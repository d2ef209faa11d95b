"""CSV intake: good records keep every character, bad ones keep their text. All records are made up for the test."""

from __future__ import annotations

from pyspark.sql.types import StructType

from txnrisk.sources.intake import intake_report, take_in

SCHEMA = StructType().add("transaction_id", "long").add("amount", "double").add("note", "string").add("n", "integer")
GOOD = {1: ('1,2.5,"a, ""b""\nsecond line ",3', (2.5, 'a, "b"\nsecond line ', 3)), 2: ('2,NaN,"",', (float("nan"), "", None)),
        3: ("3,-Infinity, plain ,-4", (float("-inf"), " plain ", -4)), 4: ('4,1e3,"C:\\dir\\",0', (1000.0, "C:\\dir\\", 0)),
        5: ("5,,,7", (None, None, 7)), 6: ('6,1.0,"r\r\nn",1', (1.0, "r\r\nn", 1))}
BAD = {'11,1.0,"x, y"': (11, "field_count"), '12,1.0,"line\nbreak",2,': (12, "field_count"), ",n/a,x,2": (None, "missing"),
       "14,n/a,x,2": (14, "bad_number"), "15,1.0,x,2.5": (15, "bad_number"), "16,12d,x,1": (16, "bad_number"),
       "17": (17, "field_count"), "x8,1.0,x,1": (None, "bad_number"), '19,1.0,x,"2",extra,more': (19, "field_count")}


def test_records_are_loaded_whole_or_quarantined_as_delivered(spark, tmp_path):
    header, good, bad = "transaction_id,amount,note,n", [text for text, _ in GOOD.values()], list(BAD)
    (tmp_path / "in").mkdir()
    for k, records in enumerate([good + bad, [good[0], bad[0]], []]):  # two records come twice, one file has none
        (tmp_path / "in" / f"{k}.csv").write_bytes(("\n".join([header, *records]) + "\n").encode())
    loaded, quarantine = take_in(spark, f"file://{tmp_path}/in", SCHEMA, ["transaction_id"], f"file://{tmp_path}/out")

    assert loaded.schema == SCHEMA
    rows = loaded.collect()
    assert len(rows) == len(GOOD) + 1 and {r[0]: repr(tuple(r[1:])) for r in rows} == {k: repr(v) for k, (_, v) in GOOD.items()}
    rows = quarantine.collect()
    assert len(rows) == len(BAD) + 1 and {r["record"]: (r["transaction_id"], r["reason"]) for r in rows} == BAD

    report = intake_report(loaded, quarantine, ["n"]).collect()
    assert len(report) == len(GOOD) + len(BAD)
    assert {r["transaction_id"]: r["n"] for r in report if r["status"] == "loaded"} == {k: v[2] for k, (_, v) in GOOD.items()}
    assert all(r["n"] is None and r["reason"] for r in report if r["status"] == "rejected")
