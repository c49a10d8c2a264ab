import re

import pytest
from pyspark.sql import DataFrame

from jobmart import execution
from jobmart.sources.scratch import ScratchTable


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def intermediates(monkeypatch, plan_of) -> list[str]:
    """Return a list that captures the query plan of each scratch table as it is written."""
    plans, original_init = [], ScratchTable.__init__

    def capture_plan(table: ScratchTable, df: DataFrame, **aggregates) -> None:
        plans.append(plan_of(df))
        original_init(table, df, **aggregates)

    monkeypatch.setattr(ScratchTable, "__init__", capture_plan)
    return plans


@pytest.fixture
def ten_rows_a_task(monkeypatch) -> None:
    """Lower ROWS_PER_TASK so that a few hundred rows simulate hundreds of millions."""
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 10, raising=False)
