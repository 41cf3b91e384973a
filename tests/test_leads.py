"""Lead-score evaluation on small hand-built outcome rows."""

from ledgerlens.plans.leads import lead_score_evaluation


def test_passing_and_failing_models(spark):
    # made-up outcome counts for the test
    good = spark.createDataFrame([("low", "a", 500, 270, 10), ("medium", "a", 300, 400, 60), ("high", "b", 200, 330, 80),
                                  ("high", "a", 0, 0, 0)], "score string, segment string, deals long, meetings long, "
                                                             "payments long")
    rows = {r.score: r for r in lead_score_evaluation(good).collect()}
    assert abs(rows["low"].meetings_share - 0.27) < 1e-12
    assert abs(rows["high"].conversion - 0.4) < 1e-12
    assert all(r.allocation_pass and r.separation_pass and r.model_pass for r in rows.values())
    bad = spark.createDataFrame([("low", 100, 500, 30), ("medium", 100, 250, 20), ("high", 100, 250, 50)],
                                "score string, deals long, meetings long, payments long")
    out = lead_score_evaluation(bad).collect()
    assert not any(r.model_pass for r in out)
    assert not out[0].allocation_pass
