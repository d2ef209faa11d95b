"""Second streaming steps that meet several batches of the first at once."""

import datetime as dt

import pandas as pd

from txnrisk.sources.tables import ID
from txnrisk.streaming.monitor import _partial_fn


class State:
    exists = False

    def update(self, value):
        self.get, self.exists = value, True


def test_hour_keeps_only_the_last_of_several_rescores():
    hour = dt.datetime(2026, 1, 1)
    changes = pd.DataFrame([(1, 0.2, 1, 1), (1, 0.2, -1, 2), (1, 0.7, 1, 2), (2, 0.9, 1, 1), (2, 0.9, -1, 2)],
                           columns=[ID, "score", "op", "change"])
    for order in (changes, changes[::-1]):
        got = next(_partial_fn([])((hour, 0), iter([order]), State()))
        assert got["rows"].item() == 1 and got["total"].item() == 0.7  # transaction 2 moved to another hour


def test_template_csv_has_header_and_order(spark, small_dir, tmp_path):
    from txnrisk.plans.evaluation import template_align

    rows = template_align(spark, small_dir, path=str(tmp_path / "csv")).collect()
    lines = [line for part in sorted((tmp_path / "csv").glob("part-*.csv")) for k, line in enumerate(part.read_text().splitlines())
             if k or line != "transaction_id,is_fraud"]
    assert next((tmp_path / "csv").glob("part-*.csv")).read_text().startswith("transaction_id,is_fraud")
    assert [int(x.split(",")[0]) for x in lines] == [r["transaction_id"] for r in rows]
