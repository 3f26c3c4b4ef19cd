"""Applicant history, worsening alerts, re-assessment and loss reports, against row-by-row calculations."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from lendscope.operators.history import SEVERITY, with_applicant_history, worsened
from lendscope.operators.scorecard import bin_predicates
from lendscope.plans import applications as A
from lendscope.plans import portfolio as P
from lendscope.sources import read_applications, read_table

from compare import assert_same_rows, rows_of_spark

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def feed():
    """Made-up applications: one busy applicant, spellings of a PAN, equal instants, blanks and the edge of the time span."""
    pans = ["AAAPA1111A", " aaapa1111a\n", "BBBPB2222B", None, "", "  "]
    rows = [(i, START + timedelta(hours=(i * 37) % 900 * 6), pans[0] if i % 3 else pans[i % 6], [None, 100.25, 5000.0, 0.1][i % 4], SEVERITY[i * 7 % 3]) for i in range(300)]
    edge = START + timedelta(days=180)
    rows += [(900, START, "CCCPC3333C", 1.5, SEVERITY[0]), (901, edge, "CCCPC3333C", 2.5, SEVERITY[1]), (902, edge, "cccpc3333c", 3.5, SEVERITY[0]), (903, edge + timedelta(microseconds=1), "CCCPC3333C", 4.0, SEVERITY[2])]
    return rows


@pytest.fixture(scope="module")
def apps(spark, feed):
    return spark.createDataFrame(feed, "application_id long, submitted_at timestamp, pan string, loan_amount_required double, status string").repartition(7)


def _who(pan):
    return (pan or "").strip().upper() or None


def test_history_counts_only_what_came_before(apps, feed):
    want = []
    for id, at, pan, _, _ in feed:
        before = [(t, amount) for _, t, other, amount, _ in feed if _who(pan) and _who(other) == _who(pan) and t < at]
        recent = [amount for t, amount in before if t >= at - timedelta(days=180)]
        want.append((id, len(before), len(recent), float(sum(a or 0 for a in recent))))
    assert_same_rows(rows_of_spark(with_applicant_history(apps)), want)
    assert with_applicant_history(apps.limit(0)).isEmpty()


def test_alerts_follow_the_application_directly_before(apps, feed):
    groups = defaultdict(list)
    for id, at, pan, _, status in feed:
        if _who(pan):
            groups[_who(pan)].append((at, id, pan, status))
    want = []
    for rows in groups.values():
        rows.sort()
        for before, now in zip(rows, rows[1:]):
            if SEVERITY.index(now[3]) > SEVERITY.index(before[3]):
                want.append((now[1], now[2], now[3], before[1], before[3], (now[0] - before[0]) // timedelta(days=1)))
    found = rows_of_spark(worsened(apps))
    assert len(want) > 20
    assert_same_rows(found, want)
    assert worsened(apps.limit(0)).isEmpty()


def test_worsening_applicants_come_from_the_feed(spark, small_dir):
    statuses = {r["application_id"]: r["status"] for r in A.warning_status(spark, small_dir).collect()}
    alerts = A.worsening_applicants(spark, small_dir).collect()
    assert alerts
    for r in alerts:
        assert statuses[r["application_id"]] == r["status"] and statuses[r["previous_application_id"]] == r["previous_status"]
        assert SEVERITY.index(r["status"]) > SEVERITY.index(r["previous_status"]) and r["days_since_previous"] >= 0


def test_reassessed_decisions_match_a_fresh_application(spark, small_dir, tmp_path):
    """The same inputs sent in as new applications get the same statuses."""
    log = read_table(spark, small_dir, "decision_log")
    new = log.selectExpr("id AS application_id", "TIMESTAMP '2026-01-01' AS submitted_at", "first_name", "last_name", "input_data.*")
    for name in ("scorecard", "model_coefficients", "states"):
        read_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    new.write.parquet(f"{tmp_path}/loan_applications.parquet")
    fresh = {r["application_id"]: r["status"] for r in A.warning_status(spark, str(tmp_path)).collect()}
    stored = {r["id"]: r["status"] for r in log.select("id", "status").collect()}
    found = P.portfolio_reassessment(spark, small_dir).collect()
    assert len(found) == len(stored)
    order = ["min_qualification", "location", "pd_v1", "pd_v2", "behaviour", "loss_given_default", "recovery_rate", "exposure_at_default"]
    for r in found:
        assert (r["current_status"], r["stored_status"]) == (fresh[r["id"]], stored[r["id"]])
        assert r["changed"] == (r["current_status"] != r["stored_status"])
        assert r["reasons"] == [reason for reason in order if reason in r["reasons"]]
        first = "Credit Worthy" if not r["reasons"] else "Upcoming Default" if order.index(r["reasons"][0]) < 4 else "Defaulted"
        assert r["current_status"] == first


@pytest.fixture(scope="module")
def valid(spark, small_dir):
    """Valid applications by id, each once, and the weights of the fixed models."""
    ids = {r["application_id"] for r in A.validate_applications(spark, small_dir).where("valid").collect()}
    apps = {r["application_id"]: r.asDict() for r in read_applications(spark, small_dir).collect() if r["application_id"] in ids}
    weights = defaultdict(dict)
    for r in read_table(spark, small_dir, "model_coefficients").collect():
        weights[r["model"]][r["feature"]] = r["weight"]
    return apps, weights


def _loss(app, bins, weights):
    pd, factor = (1 / (1 + math.exp(-weights[m]["(intercept)"] - sum(weights[m].get(b, 0) for b in bins))) for m in ("pd_v2", "ead"))
    due = app["monthly_loan_installment_amount"] * app["loan_tenure"]
    exposure = factor * app["loan_amount_required"]
    return pd, exposure, pd * min(1, max(0, 1 - app["existing_loans_amount"] / due)) * exposure if due else None


def test_loss_report_adds_up_every_valid_application(spark, small_dir, valid):
    apps, weights = valid
    bins = {r["application_id"]: r["bins"] for r in A.scorecard_bins(spark, small_dir).collect()}
    want = defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0])
    for id, app in apps.items():
        _, exposure, loss = _loss(app, bins[id], weights)
        for i, value in enumerate((1, loss is None, app["loan_amount_required"], exposure, loss or 0.0)):
            want[app["grade"], app["loan_purpose"]][i] += value
    assert_same_rows(rows_of_spark(P.portfolio_loss_report(spark, small_dir)), [(*key, *values) for key, values in want.items()])


def test_stress_raises_losses_from_the_report(spark, small_dir, valid):
    apps, _ = valid
    report, stressed = defaultdict(float), {}
    for r in P.portfolio_loss_report(spark, small_dir).collect():
        report[r["grade"]] += r["expected_loss"]
    for r in P.loss_stress_test(spark, small_dir).collect():
        stressed[r["scenario"], r["grade"]] = r
    grades = {app["grade"] for app in apps.values()}
    assert set(stressed) == {(s, g) for s in ("base", "income", "rate", "both") for g in grades}
    for (scenario, grade), r in stressed.items():
        assert r["applications"] == sum(app["grade"] == grade for app in apps.values())
        assert r["added_loss"] == pytest.approx(r["expected_loss"] - report[grade], abs=1e-3)
    # The changed values themselves: the same applications with them written in.
    unchanged = {(r["scenario"], r["grade"]): r["expected_loss"] for r in P.loss_stress_test(spark, small_dir, income_factor=1.0, rate_rise=0.0).collect()}
    assert all(value == pytest.approx(report[grade]) for (_, grade), value in unchanged.items())


def test_score_reasons_name_the_greatest_losses(spark, small_dir):
    points = defaultdict(float)
    for r in read_table(spark, small_dir, "scorecard").collect():
        points[r["feature_name"]] += r["score_final"]
    best = defaultdict(lambda: -math.inf)
    for name, _ in bin_predicates():
        best[name.partition(":")[0]] = max(best[name.partition(":")[0]], points.get(name, 0.0))
    bins = {r["application_id"]: r for r in A.scorecard_bins(spark, small_dir).collect()}
    scores = {r["application_id"]: r["credit_score"] for r in A.credit_score(spark, small_dir).collect()}
    found = A.credit_score_reasons(spark, small_dir).collect()
    assert len(found) == len(bins)
    for r in found:
        lost = {c: top - sum(points.get(b, 0.0) for b in bins[r["application_id"]]["bins"] if b.startswith(f"{c}:")) for c, top in best.items()}
        want = [] if bins[r["application_id"]]["fell_back"] else sorted((-x, c) for c, x in lost.items() if x > 1e-9)[:4]
        assert r["lost_points"] == pytest.approx([-x for x, _ in want]) and r["credit_score"] == scores[r["application_id"]]
        assert r["reasons"] == [c for _, c in want]
