"""Census, weather, payment and purchase jobs that SQL can state, against DuckDB."""

import glob
import os

import pytest
from conftest import assert_same_rows, duck

from tessera.plans import census, weather


def test_export_wage_sets_written(spark, sf001, tmp_path):
    out = str(tmp_path / "sets")
    got = census.export_wage_training_sets(spark, sf001, out_dir=out)
    assert_same_rows(got, duck(sf001, census.EXPORT_WAGE_TRAINING_SETS_SQL))
    first = open(next(p for p in glob.glob(out + "/labelled/split=train/part-*.csv")
                      if os.path.getsize(p) > 0)).readline().strip().split(",")
    assert len(first) == 12 and first[0] in {"0", "1", "2", "3", "4"}
    scoring = glob.glob(out + "/scoring/part-*.csv")
    assert scoring and all(len(line.split(",")) == 11 for p in scoring for line in open(p) if line.strip())
