"""How much the jobs shuffle and hold in memory, read from their plans and rows."""

import contextlib
import io

from procurelens.operators.rows import may_match
from procurelens.operators.sourcing import join_project_suppliers
from procurelens.sources.tables import INPUT_SCHEMAS


def plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_rows_without_a_match_are_left_out_where_they_are(spark):
    facts = spark.range(20_000).selectExpr("concat('name ', id) AS name", "if(id % 7 = 0, NULL, 'x') AS region")
    spine = facts.where("CAST(substring(name, 6) AS INT) % 10 = 3")
    kept = may_match(facts, spine, ["name", "region"])
    assert spine.exceptAll(kept).isEmpty()
    assert kept.count() <= spine.count() + 20
    assert may_match(facts, spine.limit(0), ["name", "region"]).isEmpty()
    assert "SortMergeJoin" not in plan(kept)


def sourcing_plan(spark):
    tables = [spark.createDataFrame([], INPUT_SCHEMAS[name])
              for name in ("sourcing_suppliers", "sourcing_projects", "sourcing_contacts", "org_aliases")]
    return plan(join_project_suppliers(*tables))


def test_no_task_holds_a_whole_sourcing_table(spark):
    assert "Broadcast" not in sourcing_plan(spark)


def test_supplier_rows_are_shuffled_once_for_projects_and_contacts(spark):
    # Suppliers and aliases by name, then suppliers, projects and contacts by project.
    assert sourcing_plan(spark).count("Exchange hashpartitioning") == 5
