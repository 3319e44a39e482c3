"""CSV loading: name matching ignoring case, null tokens, rejected rows, fail-fast."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from glowgrid.sources.csv_load import read_csv_table


def _write(text: str) -> str:
    d = Path(tempfile.mkdtemp(prefix="csv-"))
    (d / "part-0.csv").write_text(text)
    return str(d)


# Made-up location rows: header in other case, an extra column, a JSON field with doubled quotes,
# a NULL token and a non-numeric latitude.
CSV = '''LOCATION_ID,Name,location_type,latitude,is_active,operating_hours,extra
L1,Main St,store,40.5,True,"{""mon"": ""9-5""}",x
L2,Depot,warehouse,NULL,false,,y
L3,Pop,popup,north,true,,z
'''


def test_permissive_load(spark):
    loaded, rejected = read_csv_table(spark, _write(CSV), "locations")
    rows = {r.location_id: r for r in loaded.collect()}
    assert set(rows) == {"L1", "L2"}
    assert rows["L1"].operating_hours == '{"mon": "9-5"}' and rows["L1"].is_active is True
    assert rows["L2"].latitude is None and rows["L2"].city is None
    assert [r._reason for r in rejected.collect()] == ["bad value in latitude"]


def test_fail_fast_load(spark):
    with pytest.raises(ValueError, match="latitude"):
        read_csv_table(spark, _write(CSV), "locations", fail_fast=True)


def test_rows_with_another_number_of_fields_are_loaded(spark):
    # Made-up rows: the second ends early, the third has two fields too many.
    folder = _write("location_id,name,location_type,latitude\nL1,Main St,store,40.5\nL2,Depot\nL3,Pop,popup,1.5,x,y\n")
    loaded, rejected = read_csv_table(spark, folder, "locations")
    assert {(r.location_id, r.name, r.location_type, r.latitude) for r in loaded.collect()} == {
        ("L1", "Main St", "store", 40.5), ("L2", "Depot", None, None), ("L3", "Pop", "popup", 1.5)}
    assert rejected.count() == 0
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_table(spark, folder, "locations", fail_fast=True)[0].collect()
