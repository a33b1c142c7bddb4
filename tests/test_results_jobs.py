"""Metrics files against a brute-force reading with Python's json module."""

import json
import math
import os

import duckdb
import pytest

from lyricguard.plans import results_jobs as J
from lyricguard.sources.metric_files import RECORD_COLUMNS

FIELDS = RECORD_COLUMNS[2:]


def _expected(source_dir):
    rows = duckdb.sql(f"SELECT path, body FROM read_parquet('{source_dir}/metric_files.parquet')").fetchall()
    out = {}
    for path, body in rows:
        text = "\n".join(line for line in body.strip().splitlines() if line.strip())
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        items = doc if isinstance(doc, list) else [doc]
        for i, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            rec = []
            for f in FIELDS:
                v = item.get(f)
                rec.append(v if f == "model" or v is None else float(v))
            out[(path, i)] = tuple(rec)
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_metric_files(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    want = _expected(src)
    got = {(r["path"], r["record_no"]): tuple(r[f] for f in FIELDS) for r in J.read_metric_files(spark, src).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert all(_same(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


def test_best_model_and_comparison(spark, sf001):
    want = _expected(sf001)
    f1 = FIELDS.index("f1_weighted")

    def ranked(v):
        x = v[f1]
        return 0.0 if x is None or math.isnan(x) else x

    best_key = sorted(want, key=lambda k: (-ranked(want[k]), k[0], k[1]))[0]
    best = J.best_model(spark, sf001).collect()
    assert len(best) == 1
    assert (best[0]["path"], best[0]["record_no"]) == best_key
    assert best[0]["f1_weighted"] == ranked(want[best_key])
    comp = J.model_comparison(spark, sf001).collect()
    assert len(comp) == len(want)
    assert all(r["accuracy"] is not None and r["auc_roc"] is not None for r in comp)


def test_results_review_reports_five_rows_per_chosen_run(spark, sf001):
    rows = J.results_review(spark, sf001).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], []).append(r["report_row"])
    assert by_run and all(sorted(v) == sorted(["Clean", "Explicit", "accuracy", "macro avg", "weighted avg"]) for v in by_run.values())
    assert len({r["model"] for r in rows}) == len(by_run)
