"""Ordered exclusion rules that tag each removed row with a removal reason."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import DataFrame

from joulebook.functions.sql import case_when, literal
from joulebook.operators.reshape import derive_columns, summary_rows


class RemovalRule(NamedTuple):
    """A reason for removal and the SQL condition under which it applies."""

    reason: str
    condition: str

    def counters(self) -> dict[str, str]:
        """Return aggregate expressions that count the rows matched and the rows removed by this rule."""
        return {
            "n_matched": f"count(if({self.condition}, 1, NULL))",
            "n_removed": f"count(if(reason = {literal(self.reason)}, 1, NULL))",
        }


@dataclass(frozen=True)
class ScreeningResult:
    """All input rows of a step, with a ``reason`` column that is null for retained rows."""

    SIZES: ClassVar = {
        "rows_before": "count(1)",
        "rows_after": "count(1) - count(reason)",
    }

    rows: DataFrame
    rules: Sequence[RemovalRule]
    dropped_columns: Sequence[str] = ()
    details: Mapping[str, Any] = field(default_factory=dict)

    @property
    def kept(self) -> DataFrame:
        """The retained rows, without ``reason`` and the columns in ``dropped_columns``."""
        return self.rows.where("reason IS NULL").drop("reason", *self.dropped_columns)

    @property
    def removed(self) -> DataFrame:
        """The removed rows with all columns, including ``reason``."""
        return self.rows.where("reason IS NOT NULL")

    def audit(self) -> DataFrame:
        """Return row counts per rule. A row can match several rules, but each removal is counted once."""
        count_exprs = [
            {"reason": literal(rule.reason), **self.SIZES, **rule.counters()}
            for rule in self.rules
        ]
        return summary_rows(self.rows, count_exprs)


def apply_rules(
    df: DataFrame,
    rules: Sequence[RemovalRule],
    exempt: str = "false",
    dropped_columns: Sequence[str] = (),
    **details: Any,
) -> ScreeningResult:
    """Tag each non-exempt row with the reason of the first matching rule."""
    reason_expr = case_when([(rule.condition, rule.reason) for rule in rules])
    flagged_df = derive_columns(df, {"reason": f"if({exempt}, NULL, {reason_expr})"})
    return ScreeningResult(flagged_df, rules, dropped_columns, details)
