"""Run the cleaning steps in their configured order and publish each step's results."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from joulebook.cleaning.steps import STEPS, Step
from joulebook.functions.digests import fingerprint
from joulebook.functions.sql import literal
from joulebook.operators.reshape import derive_columns
from joulebook.operators.rules import ScreeningResult
from joulebook.schema import CLEANED_TABLE
from joulebook.settings import CleaningSettings
from joulebook.sources.history import record_output
from joulebook.sources.workspace import Workspace


@dataclass(frozen=True)
class CleaningRun:
    """Cleaning results keyed by step name, and the rows that passed every step."""

    steps: Mapping[str, ScreeningResult]
    cleaned: DataFrame

    def removed(self) -> DataFrame:
        """Return removed reports with their values at removal, the ``step`` and the ``reason``."""
        return _union_steps(
            {name: result.removed for name, result in self.steps.items()}
        )

    def audit(self) -> DataFrame:
        """Return input, matched, removed and remaining row counts per step and rule."""
        return _union_steps(
            {name: result.audit() for name, result in self.steps.items()}
        )

    def publish(self, workspace: Workspace) -> DataFrame:
        """Publish the cleaned table, record it in the load history and return it."""
        published = workspace.publish(
            CLEANED_TABLE,
            self.cleaned,
            measures={"fingerprint": fingerprint(self.cleaned.columns)},
        )
        record_output(workspace, CLEANED_TABLE)
        return published


def run_cleaning(
    reports: DataFrame,
    settings: CleaningSettings,
    known_steps: Mapping[str, Step] = STEPS,
    workspace: Workspace | None = None,
    folder: str = "steps",
) -> CleaningRun:
    """Run the configured steps in order, passing each step's retained rows to the next.

    With a workspace, each step is published under ``folder`` and the next reads the stored output,
    avoiding recomputation. Without one, the results are lazy plans that need a single scan each.
    """
    unknown_steps = [name for name in settings.steps if name not in known_steps]
    if unknown_steps:
        raise ValueError(
            f"Unknown cleaning steps {unknown_steps}; choose from {list(known_steps)}"
        )
    df, results = reports, {}
    for name in settings.steps:
        result = known_steps[name](df, settings)
        results[name] = (
            _publish_step(workspace, f"{folder}/{name}", result, len(df.columns))
            if workspace
            else result
        )
        df = results[name].kept
    return CleaningRun(results, df)


def _publish_step(
    workspace: Workspace, name: str, result: ScreeningResult, columns_before: int
) -> ScreeningResult:
    """Write a step's rows partitioned by outcome (kept or removed), with its counts as metadata."""
    count_exprs = dict(result.SIZES)
    for rule in result.rules:
        count_exprs |= {
            f"{kind}: {rule.reason}": expr for kind, expr in rule.counters().items()
        }
    published = workspace.publish(
        name,
        derive_columns(
            result.rows, {"outcome": "if(reason IS NULL, 'kept', 'removed')"}
        ),
        partition_by=["outcome"],
        measures=count_exprs,
        columns_before=columns_before,
        columns_after=len(result.kept.columns),
        **result.details,
    )
    return replace(result, rows=published.drop("outcome"))


def _union_steps(dfs_by_step: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.selectExpr(f"{literal(name)} AS step", "*")
        for name, df in dfs_by_step.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
