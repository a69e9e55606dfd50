"""Job-run replay against a step-by-step simulation of the writes."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from recordflow.plans import run_jobs
from tests.conftest import rows_of_spark

MODES = {"append", "overwrite", "error", "ignore", "publish"}


def _simulate(base, modes=MODES, before=None):
    """Apply attempts one by one to in-memory targets, as a writer would.

    ``before`` collects each target's records as they were before its last applied attempt.
    """
    runs = {(r["run_id"], r["attempt"]): r for r in pq.read_table(f"{base}/job_runs.parquet").to_pylist()}
    recs = defaultdict(list)
    for r in pq.read_table(f"{base}/run_records.parquet").to_pylist():
        recs[(r["run_id"], r["attempt"])].append(r)
    order = sorted(
        (r for r in runs.values() if r["status"] == "succeeded"),
        key=lambda r: (r["finished_at"] is None, r["finished_at"] or 0, r["run_id"]),
    )
    state, marker, outcome, last = {}, defaultdict(bool), {}, {}
    for r in order:
        mode = (r["save_mode"] or "").strip().lower()
        key = (r["run_id"], r["attempt"])
        if mode not in modes:
            outcome[key] = "bad_mode"
            continue
        t = r["target"]
        exists = t in state
        new = [(t, x["part_key"], x["record_key"], x["payload"], r["run_id"]) for x in recs[key]]
        if mode in ("error", "ignore") and exists:
            outcome[key] = "rejected_exists" if mode == "error" else "skipped_exists"
            continue
        if before is not None:
            before[t] = list(state.get(t, []))
        if mode == "overwrite" or not exists:
            state[t] = list(new) if mode != "publish" or not exists else state.get(t, [])
            if mode == "publish":
                state[t] = list(new)
        elif mode == "append":
            state[t].extend(new)
        elif mode == "publish":
            parts = {x[1] for x in new}
            state[t] = [x for x in state[t] if x[1] not in parts] + new
        if mode == "overwrite":
            marker[t] = False
        if r["mark_success"] is not False:
            marker[t] = True
        outcome[key] = "applied"
        last[t] = r["run_id"]
    return runs, recs, state, marker, outcome, last


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_replay_matches_simulation(spark, sf):
    from tests.conftest import data_dir

    base = data_dir(sf)
    _, _, state, _, _, _ = _simulate(base)
    want = Counter(x for rows in state.values() for x in rows)
    assert rows_of_spark(run_jobs.replay_output_runs(spark, base)) == want


def test_save_and_publish_match_simulation(spark, base):
    _, _, state, _, _, _ = _simulate(base, {"append", "overwrite", "error", "ignore"})
    want = Counter((t, run, p, k, v) for rows in state.values() for (t, p, k, v, run) in rows)
    assert rows_of_spark(run_jobs.save(spark, base)) == want
    _, _, state, _, _, _ = _simulate(base, {"publish"})
    assert rows_of_spark(run_jobs.publish(spark, base)) == Counter(x for rows in state.values() for x in rows)


@pytest.mark.parametrize("modes", [MODES, {"publish"}])
def test_markers_stand_where_attempts_ask_for_them(spark, base, scratch, modes):
    from urllib.parse import unquote_plus

    run_jobs.publish_targets(spark, base, scratch + "/out", tuple(modes))
    marked = {p.parent.name.removeprefix("target_folder=is-") for p in Path(scratch).glob("out/*/_SUCCESS")}
    _, _, _, marker, _, _ = _simulate(base, modes)
    assert {unquote_plus(m.replace("~", "%")) for m in marked} == {t for t, wanted in marker.items() if wanted}
    assert not Path(scratch, "out/_SUCCESS").exists()
    folders = {p.name for p in Path(scratch).glob("out/*/part_key=*")}
    assert "part_key=dt%3D2026-03-14" in folders and all(f.startswith("part_key=") for f in folders)


def test_outcomes_and_status_match_simulation(spark, base):
    runs, recs, state, marker, outcome, last = _simulate(base)
    by_run = defaultdict(list)
    for (run, att), r in runs.items():
        by_run[run].append(att)
    want = Counter()
    for run, atts in by_run.items():
        fin = max(atts)
        r = runs[(run, fin)]
        o = "not_committed" if r["status"] != "succeeded" else outcome[(run, fin)]
        want[(run, len(atts), fin, o, len(recs[(run, fin)]))] += 1
    assert rows_of_spark(run_jobs.run_outcomes(spark, base)) == want
    targets = {r["target"] for r in runs.values()}
    want = Counter(
        (
            t,
            t in state,
            len(state.get(t, [])),
            len({x[1] for x in state.get(t, [])}),
            last.get(t),
            marker[t],
        )
        for t in targets
    )
    assert rows_of_spark(run_jobs.target_status(spark, base)) == want


def test_orphaned_staging(spark, base):
    runs, recs, *_ = _simulate(base)
    want = Counter(
        (k[0], k[1], r["target"], len(recs[k]), len({x["part_key"] for x in recs[k]}))
        for k, r in runs.items()
        if r["status"] in ("failed", "killed") and recs[k]
    )
    assert rows_of_spark(run_jobs.orphaned_staging_records(spark, base)) == want


@pytest.mark.parametrize("name", ["replay_output_runs", "save", "publish", "orphaned_staging_records", "output_changes_since", "rollback_last_run"])
def test_job_matches_sql(spark, base, name):
    from recordflow.plans import run_sql
    from tests.conftest import assert_same_rows

    assert_same_rows(getattr(run_jobs, name)(spark, base), getattr(run_sql, name.upper()), base)


@pytest.mark.parametrize("name", ["run_outcomes", "target_status"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_audits_match_sql(spark, name, sf):
    from recordflow.plans import run_sql
    from tests.conftest import assert_same_rows, data_dir

    base = data_dir(sf)
    assert_same_rows(getattr(run_jobs, name)(spark, base), getattr(run_sql, name.upper()), base)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rollback_restores_what_stood_before_the_last_write(spark, sf):
    from tests.conftest import data_dir

    before = {}
    _simulate(data_dir(sf), before=before)
    want = Counter(x for rows in before.values() for x in rows)
    assert want and rows_of_spark(run_jobs.rollback_last_run(spark, data_dir(sf))) == want
