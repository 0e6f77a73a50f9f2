"""The exported training set: compressed files that hold the whole table."""

from pathlib import Path

from courtline.plans.selection import training_set_export
from courtline.plans.training import training_table


def test_export_is_compressed_and_whole(spark, tiny, tmp_path):
    back = training_set_export(spark, tiny, f"{tmp_path}/csv")
    files = [f.name for f in Path(tmp_path, "csv").glob("part-*")]
    assert files and all(name.endswith(".csv.gz") for name in files)
    table = training_table(spark, tiny)
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()
