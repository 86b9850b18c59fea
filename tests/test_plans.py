"""Plan checks: no Python in the flagship's rows, no pair explosion, scans pruned."""

from tickerpulse.plans import mentions as M
from tickerpulse.plans.inputs import Inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_equi_joined(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = _plan(M.priced_mentions(inp.comment_log, inp.quote_log, inp.stop_words, inp.lexicon))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "ticker" in plan and "_bucket" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = _plan(M.priced_mentions(inp.comment_log, inp.quote_log, inp.stop_words, inp.lexicon))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "quote_log" in line:
            assert "key" not in line.split("ReadSchema")[1]
