"""Readers of the delivered layouts, on hand-built lines with odd rows.

All ids, tokens and numbers below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellprint.sources.fingerprint_file import parse_fingerprint_file
from cellprint.sources.payload import parse_payload
from cellprint.sources.quality import parse_quality_lines, parse_quality_train
from cellprint.sources.report_text import parse_report13, usable_report13


def rtt_line(objid="888", s1ap="2686072640", ncrsrp="33", scrsrp="38", ncci="333", trailing=""):
    f = [""] * 42
    f[0], f[2], f[3], f[6] = "V", objid, s1ap, "2018-03-14 13:39:17.120"
    f[13], f[28], f[34], f[40], f[41] = ncrsrp, scrsrp, ncci, "119.27", "26.08"
    return ",".join(f) + trailing


def payload_line(pairs, cut=False):
    f = ["2026-04-01 18:22:49.083", "4099430249", "43232770", "LTE", "0", "36"]
    for ncci, rsrp in pairs:
        f += [ncci, "0", "", rsrp]
    f += ["103.1244168265489", "25.2278426872933"]
    line = ",".join(f)
    return ",".join(line.split(",")[:20]) if cut else line + "\r"


def test_payload_pairs_stay_aligned(spark):
    lines = [
        (1, payload_line([("162195458", "19"), ("", "33"), ("0", ""), ("", ""), ("77", "40")])),
        (2, payload_line([("1", "1")] * 5, cut=True)),
    ]
    reports, bad = parse_payload(spark.createDataFrame(lines, "line_id long, line string"))
    r = reports.first()
    assert r["ncci"] == ["162195458", "0", "77"]
    assert r["ncrsrp"] == [19.0, None, 40.0]
    assert r["lon4"] == "103.1244" and r["lat4"] == "25.2278" and r["scrsrp"] == 36.0
    assert [x["line_id"] for x in bad.collect()] == [2]


def test_fingerprint_file_last_id_wins_and_invalid_rows(spark):
    rows = [
        ("C", "119.2766-26.0855", "50.7", "1-2-1", "36.3-43.7-30.0"),
        ("C", "119.2766-26.0855", "50.7", "1-2-1", "36.3-43.7-30.0"),   # exact repeat
        ("C", "119.2769-26.0859", "40.0", "1-2", "36.3"),               # lengths differ
        ("C", "119.2761-26.0851", "40.0", "1-2", "36.3-x"),             # not a number
    ]
    df = spark.createDataFrame(rows, "objid string, lonlat string, scrsrp_avg string, ncci_list string, ncrsrp_list string")
    got = {r["lonlat"]: r for r in parse_fingerprint_file(df).collect()}
    assert len(got) == 3
    ok = got["119.2766-26.0855"]
    assert ok["valid"] and ok["neighbours"] == {"1": 30.0, "2": 43.7}
    assert (ok["lon_e4"], ok["lat_e4"], ok["grid_lon_e4"], ok["grid_lat_e4"]) == (1192766, 260855, 1192765, 260855)
    assert not got["119.2769-26.0859"]["valid"] and got["119.2769-26.0859"]["neighbours"] is None
    assert not got["119.2761-26.0851"]["valid"]


def quality_line(cells: dict, n=29):
    c = [""] * n
    for i, v in cells.items():
        if i < n:
            c[i] = v
    return "\x01".join(c)


BASE = {1: "eci1", 2: "enb", 3: "1775941483", 4: "2452", 5: "468", 6: "-77", 18: "msisdn-token",
        20: "962", 21: "C468", 24: "1", 25: "1", 27: "47", 28: "21"}


def test_quality_lines_validity_and_types(spark):
    lines = [
        (1, "f", quality_line({**BASE, 10: "2452", 11: "75", 12: "-75"})),
        (2, "f", quality_line({**BASE, 24: "0"})),                     # flagged invalid
        (3, "f", quality_line(BASE, n=27)),                            # too short
        (4, "f", quality_line({**BASE, 10: "2452", 11: "75", 12: "NIL"})),
    ]
    p = parse_quality_lines(spark.createDataFrame(lines, "line_id long, src_file string, line string"))
    got = {r["line_id"]: r for r in p.collect()}
    assert sorted(got) == [1, 4]
    assert got[1]["n_rsrp"] == -75.0 and got[1]["s_pci"] == 468 and got[1]["seci"] == "eci1"
    assert got[4]["n_rsrp"] is None and not got[4]["numeric_ok"]


def test_quality_train_groups_label_and_parse_flag(spark):
    cols = (["msisdn", "seci", "timetoken", "ltescphr", "ltescsinrul", "spci", "searfcn", "srsrp", "rsrq"]
            + [f"{p}{i}" for p in ("npci", "nearfcn", "nrsrp", "nrsrq") for i in range(1, 7)] + ["quality"])

    def row(quality, npci=("199", "", "415", "", "", ""), phr="3"):
        vals = {"msisdn": "m", "seci": "s", "timetoken": "1", "ltescphr": phr, "ltescsinrul": "23",
                "spci": "364", "searfcn": "1300", "srsrp": "-114", "rsrq": "-18", "quality": quality}
        for i in range(1, 7):
            present = npci[i - 1] != ""
            vals[f"npci{i}"] = npci[i - 1]
            vals[f"nearfcn{i}"] = "1300" if present else ""
            vals[f"nrsrp{i}"] = str(-110 - i) if present else ""
            vals[f"nrsrq{i}"] = "-5" if present else ""
        return tuple(vals[c] for c in cols)

    df = spark.createDataFrame([row("2"), row(""), row("unknown"), row("1", phr="x")], ", ".join(f"{c} string" for c in cols))
    got = parse_quality_train(df).collect()
    assert [r["label"] for r in got] == [2.0, None, None, 1.0]
    assert [n["pci"] for n in got[0]["neighbours"]] == [199, 415]
    assert [n["rsrp"] for n in got[0]["neighbours"]] == [-111.0, -113.0]
    assert got[0]["parse_ok"] and not got[3]["parse_ok"] and got[3]["neighbours"] is None


def test_strict_report_text_fails_on_a_malformed_number(spark):
    good = "c1,1,42.0,n1,2,33.0,119.2746,26.0852,1521005969440,806670470,h,o,d"
    blank = "c1,1,42.0,n1,2,,119.2746,26.0852,1521005969440,806670470,h,o,d"
    lines = spark.createDataFrame([(good,), (blank,), ("short,line",)], "value string")
    got = parse_report13(lines).collect()
    assert len(got) == 2 and got[1]["ncrsrp"] is None and got[0]["timestamp_ms"] == 1521005969440
    bad = spark.createDataFrame([(good,), (good.replace("33.0", "3x"),)], "value string")
    with pytest.raises(Exception, match="malformed"):
        parse_report13(bad).collect()
    assert parse_report13(lines).select(F.sum("scrsrp")).first()[0] == 84.0


def test_strict_report_text_reads_empty_fields_as_null(spark):
    lines = ["c1,,42.0,,2,,,,1521005969440,806,h,,d", "c1,1,42.0,n1,2,33.0,119.2,26.0,1521005969440,806,h,o,",
             "c1,1,42.0,n1,2,33.0,119.2,26.0,1521005969440,806,h, o ,d,,"]
    got = parse_report13(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [tuple(r) for r in got] == [
        ("c1", None, 42.0, None, "2", None, None, None, 1521005969440, "806", "h", None, "d"),
        ("c1", "1", 42.0, "n1", "2", 33.0, 119.2, 26.0, 1521005969440, "806", "h", " o ", "d")]


def test_report13_without_unusable_lines(spark):
    good = "c1,,42.0,null,2, 33 ,119.2746,26.0852,1521005969440,806,h,o,d"
    lines = [good, good + "\r", good.replace("42.0", "NIL"), good.replace(" 33 ", ""), good.replace(" 33 ", "-"), good + ",x",
             good[:-1], good.replace("1521005969440", " 1521005969440"), good.replace("119.2746", "NaN"), "c1,2", "", None]
    got = usable_report13(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")).collect()
    row = ("c1", "", 42.0, "null", "2", 33.0, 119.2746, 26.0852, 1521005969440, "806", "h", "o", "d")
    assert sorted(tuple(r) for r in got) == [(0, *row), (1, *row)]
