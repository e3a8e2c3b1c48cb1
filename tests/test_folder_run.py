"""Reports on a small made-up export folder, for chosen hours and batches."""

import pytest
from pyspark.errors import AnalysisException

from campuscard import __main__ as command
from campuscard.plans.folder_run import export_folder_run

FILES = {
    "account/account_001.txt": "﻿100001\t20140001\t男\t1995\t2014\t本科\r\n100002\t20140002\t女\t1995\t2014\t硕士\n100003\tcut off\n",
    "merchant.txt": "35\t一餐\t1000001\t Noodles \tA-1\t2010-09-01\n35\t一餐\t1000002\tTea\tA-2\t2010-09-01\n",
    "gettxtbyhour/1/7-m-00000": "7\t100001\t1000001\t35\t300\n7\t100002\t1000001\t00\t50\n\n7\t100001\t1000001\t35\n",
    "gettxtbyhour/1/7-m-00001": "7\t100001\t1000001\t35\t300\r\n7\t999999\t1000009\t120\t-20\n",
    "gettxtbyhour/1/12-m-00000": "12\t100002\t1000002\t35\t700\n",
    "gettxtbyhour/2/7-m-00000": "7\t100002\t1000002\t35\t10\n",
}


@pytest.fixture()
def export(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "export" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "export")


def test_every_part_file_of_the_chosen_hours_and_batches_counts(spark, export, tmp_path):
    out = tmp_path / "reports"
    found = [tuple(r) for r in export_folder_run(spark, export, str(out), hours=[7], batches=[1]).collect()]
    assert [r for r in found if r[0] != "cohort"] == [
        ("revenue", 7, "all", None, None, 580), ("merchant", 7, "1000001", "Noodles", None, 650),
        ("merchant", 7, "1000002", "Tea", None, 0)]
    cohorts = {r[2]: r[3:] for r in found if r[0] == "cohort"}
    assert len(cohorts) == 6 and cohorts["本科男"] == (None, 2, 600) and cohorts["硕士女"] == (None, 1, 50)
    assert [p.name for p in (out / "merchant" / "report").glob("hour=*")] == ["hour=7"]
    assert sum(1 for _ in (out / "revenue" / "quarantine").glob("part-*")) >= 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_folder_run(spark, export, str(out), hours=[7], batches=[1])


def test_a_run_for_fewer_hours_gives_exactly_their_rows(spark, export, tmp_path):
    whole = {tuple(r) for r in export_folder_run(spark, export, str(tmp_path / "a"), hours=range(24)).collect()}
    for hour in (7, 12, 3):
        part = export_folder_run(spark, export, str(tmp_path / str(hour)), hours=[hour]).collect()
        assert {tuple(r) for r in part} == {r for r in whole if r[1] == hour}


def test_command_line_chooses_hours(spark, export, tmp_path):
    assert command.numbers("7-9,12") == [7, 8, 9, 12]
    with pytest.raises(SystemExit):
        command.main(["merchant_revenue", export, "--hours", "7"])
    assert command.main(["export_folder_run", export, "--hours", "7", "--batches", "1,2",
                         "--output", str(tmp_path / "result")]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).where("report = 'revenue'").first()["amount"] == 590
