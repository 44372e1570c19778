"""Helpers for capturing the physical plans of a job's materialized intermediate tables."""

from tallyreel.sources import scratch


def capture_scratch_plans(spark, monkeypatch) -> list[str]:
    """Return a list that accumulates the physical plan of each scratch table this session writes."""
    plans, original_write = [], scratch._write_scratch

    def write_spy(df, scope):
        if df.sparkSession is spark:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, scope)

    monkeypatch.setattr(scratch, "_write_scratch", write_spy)
    return plans
