"""Report rendering: fields, nulls and arrays in headerless TSV; one folder per partition value."""

import os

from campuscard.sources import sinks


def test_tsv_lines_keep_field_positions_for_nulls_and_join_arrays(spark, tmp_path):
    df = spark.createDataFrame([(7, "a", None, [1, 2]), (7, None, 3, []), (9, "c", 4, None)],
                               "hour int, name string, n int, v array<bigint>")
    path = str(tmp_path / "report")
    sinks.write_tsv_report(df, path, ["name", "n", "v"], sort_by=["name"], partition_by=["hour"])
    assert sorted(d for d in os.listdir(path) if d.startswith("hour=")) == ["hour=7", "hour=9"]
    back = sorted((r["hour"], r["line"]) for r in sinks.read_tsv_report(spark, path).collect())
    assert back == [(7, "\t3\t"), (7, "a\t\t1,2"), (9, "c\t4\t")]
