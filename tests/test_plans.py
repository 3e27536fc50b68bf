"""Physical plans: pushdown, pruning, partial aggregation, no cross joins, no per-row Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from litlake.jobs import catalogue
from litlake.operators import register as reg
from litlake.operators import students as st
from litlake.plans import gold, yearly
from litlake.sources.tables import Tables

# Jobs that run streams or several writes; their returned frames are reads of written tables.
SKIP = {"stream_gold_documents", "stream_to_silver", "stream_quarantine", "stream_upsert_students",
        "full_refresh", "bronze_ingest", "gated_publish", "layer_row_counts", "upsert_students",
        "incremental_year_refresh", "refresh_documents", "dashboard_panel", "serving_rows"}
PYTHON_ALLOWED = {"scan_workbooks"}


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(set(catalogue()) - SKIP))
def test_no_cross_joins_and_no_row_python(spark, small, name):
    plan = plan_of(catalogue()[name](spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan


def test_flagship_prunes_pushes_and_aggregates_partially(spark, small):
    plan = plan_of(gold.gold_computed(spark, small))
    assert "PushedFilters: [IsNotNull(in_presenca_lp), EqualTo(in_presenca_lp,1), IsNotNull(co_municipio)]" in plan
    assert "ReadSchema: struct<id_aluno:bigint,co_municipio:bigint,in_presenca_lp:int,vl_proficiencia_lp:double>" in plan
    tree = plan_of(gold.gold_computed(spark, small), "simple")
    exchange = tree.index("Exchange hashpartitioning(co_municipio")
    assert tree.index("partial_avg", exchange) > exchange
    assert tree.index("functions=[min(") < exchange


def test_top_k_per_year_limits_before_the_shuffle(spark, small):
    t = Tables(spark, small)
    plan = plan_of(yearly.top_per_year(yearly.registered_period_stats(t.student_scores, t.municipalities)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_validation_broadcasts_the_register_not_the_facts(spark, small):
    t = Tables(spark, small)
    plan = plan_of(st.with_reasons(t.student_scores, reg.known_codes(t.municipalities)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_record_resolution_aggregates_partially(spark, small):
    t = Tables(spark, small)
    plan = plan_of(st.latest_records(t.student_scores))
    assert "partial_max" in plan


@pytest.mark.parametrize("job", ["filter_choices", "year_over_year_change", "status_transitions"])
def test_the_facts_are_scanned_once(spark, small, job):
    plan = plan_of(catalogue()[job](spark, small), "simple")
    assert sum("FileScan" in line and "student_scores.parquet" in line for line in plan.splitlines()) == 1
