"""Backtest a proposed contract change against past deliveries."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from martwright.contracts.checks import Check
from martwright.contracts.runner import ContractViolation, evaluate
from martwright.contracts.violations import flag_rows
from martwright.functions import quoted

log = logging.getLogger(__name__)


def compare_contracts(
    df: DataFrame,
    current: Sequence[Check],
    proposed: Sequence[Check],
    delivery_col: str,
) -> DataFrame:
    """Evaluate the current and proposed contracts for each value of `delivery_col`.

    `verdict` is 'already_blocked', 'newly_blocked' or 'passed'. `newly_failing_rows` counts rows
    that pass the current contract but fail the proposed one, and `newly_failing_checks` lists the
    added checks that fail. Checks common to both contracts run once.
    """
    added = [check for check in proposed if check not in current]
    check_groups = {
        "shared": [check for check in current if check in proposed],
        "dropped": [check for check in current if check not in proposed],
        "added": added,
    }
    results_df = evaluate(
        dict.fromkeys(check_groups, df), check_groups, by=[delivery_col]
    ).selectExpr(
        delivery_col,
        "IF(status = 'fail', table_name, NULL) AS failed_part",
        "concat(check_name, '(', column_name, ')') AS label",
    )
    new_failure_counts_df = (
        _newly_failing_rows(df, current, added, delivery_col)
        .groupBy(delivery_col)
        .count()
    )
    return (
        results_df.unionByName(new_failure_counts_df, allowMissingColumns=True)
        .groupBy(delivery_col)
        .agg(
            expr("count_if(failed_part != 'added') AS current_failed_checks"),
            expr("count_if(failed_part != 'dropped') AS proposed_failed_checks"),
            expr("coalesce(sum(count), 0) AS newly_failing_rows"),
            expr(
                "collect_list(IF(failed_part = 'added', label, NULL)) AS newly_failing_checks"
            ),
        )
        .selectExpr(
            "*",
            """CASE WHEN current_failed_checks > 0 THEN 'already_blocked'
                    WHEN proposed_failed_checks > 0 THEN 'newly_blocked'
                    ELSE 'passed' END AS verdict""",
        )
    )


def _newly_failing_rows(
    df: DataFrame, current: Sequence[Check], added: Sequence[Check], delivery_col: str
) -> DataFrame:
    checks_by_flag = {
        flag: [check for check in checks if check.can_run_on(df)]
        for flag, checks in {"_fails_now": current, "_would_fail": added}.items()
    }
    required_cols = {
        delivery_col,
        *(
            name
            for checks in checks_by_flag.values()
            for c in checks
            for name in c.needs
        ),
    }
    flagged_df = flag_rows(
        df.select(*map(quoted, sorted(required_cols))),
        checks_by_flag,
        by=[delivery_col],
    )
    return flagged_df.filter("_would_fail AND NOT _fails_now")


def enforce_change(comparison_df: DataFrame, strict: bool = True) -> None:
    """Raise if the proposed contract blocks currently passing deliveries; warn if not `strict`."""
    blocking_checks_df = comparison_df.filter("verdict = 'newly_blocked'").select(
        explode("newly_failing_checks")
    )
    checks = sorted(label for (label,) in blocking_checks_df.distinct().collect())
    if checks:
        message = (
            f"The proposed contract would block past deliveries: {', '.join(checks)}"
        )
        if strict:
            raise ContractViolation(message)
        log.warning(message)
