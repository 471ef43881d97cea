"""Looking into physical plans."""

import re


def get_operators_above_candle_scan(plan):
    """The operators from the first scan of the candles up to the root, as far as they are first children."""
    lines = plan[: plan.index("candles.parquet")].splitlines()
    return [line.lstrip(" :+-") for line in reversed(lines)]


def get_candle_pushed_filters(plan):
    return re.search(
        r"PushedFilters: \[(.*?)\]", plan[plan.index("candles.parquet") :]
    ).group(1)


def collect_operator_metrics(result, operator, metric):
    """Run a query that is planned without adaptive execution, and list a metric of each such operator, root first."""

    def walk(step):
        if step.nodeName().startswith(operator):
            yield step.metrics().apply(metric).value()
        for number in range(step.children().size()):
            yield from walk(step.children().apply(number))

    result.collect()
    return list(walk(result._jdf.queryExecution().executedPlan()))
