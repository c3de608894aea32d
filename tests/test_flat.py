"""Flat CSV exports: reading with a fixed schema, and ordered ingest with each line's own code."""

import os
from seawake.sources.flat import read_flat_reports

HEADER = "mmsi,ship_name,ship_type_code,latitude,longitude,sog,cog,heading,timestamp\n"
# Made-up export lines: quoted names, an empty code, a bad time, a repeated key.
DAY_ONE = (HEADER
           + '2001,"TANK, ONE",81,20.0,55.0,10.0,90.0,511,2026-07-02T12:00:00Z\n'
           + '2001,"TANK, ONE",81,20.1,55.0,10.0,90.0,511,2026-07-02T12:00:00.500Z\n'
           + '2002,"say ""hi"" ",,21.0,56.0,,,,2026/07/02 12:05:00\n'
           + '2003,CARGO,75,22.0,57.0,5.0,1.0,1,n/a\n')
DAY_TWO = (HEADER
           + '2001,TANK ONE,70,19.0,54.0,11.0,90.0,511,2026-07-02 12:00:00\n'
           + ',NOBODY,30,20.0,55.0,1.0,1.0,1,2026-07-03 00:00:00\n')
DAY_THREE = HEADER + '2002,,"",21.5,56.5,1.5,2.0,3,1783000000\n'


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_reader_keeps_text_and_lines(spark, workdir):
    _write(workdir, "a.csv", DAY_ONE)
    _write(workdir, "c.csv", DAY_THREE)
    rows = {(r.source_file, r.line): r for r in read_flat_reports(spark, workdir).collect()}
    assert sorted(rows) == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("c.csv", 1)]
    assert rows[("a.csv", 1)].ship_name == "TANK, ONE"
    assert rows[("a.csv", 3)].ship_name == 'say "hi" ' and rows[("a.csv", 3)].ship_type_code is None
    assert rows[("a.csv", 3)].sog is None
    assert rows[("c.csv", 1)].ship_name is None and rows[("c.csv", 1)].ship_type_code == ""
