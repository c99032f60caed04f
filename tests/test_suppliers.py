"""Alias proposals against comparing every two names; supplier views worked out by hand."""

import random
from decimal import Decimal

import duckdb
import pytest

from procurelens import queries
from procurelens.operators.name_search import closest_names
from procurelens.plans import suppliers
from procurelens.sources.tables import INPUT_SCHEMAS
from tests.conftest import tables_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_closest(names: set[str], known: set[str]) -> set[tuple[str, str, int]]:
    found = set()
    for name in names:
        close = [(edits(name, other), other) for other in known if abs(len(name) - len(other)) <= max(len(name), len(other)) // 10]
        close = [(n, other) for n, other in close if 10 * n <= max(len(name), len(other))]
        found |= {(name, other, n) for n, other in close if n == min(close)[0]}
    return found


def mistyped(dice: random.Random, name: str) -> str:
    letters = list(name)
    for _ in range(dice.randint(0, 1 + len(name) // 9)):
        at = dice.randrange(len(letters) + 1)
        letters[at:at + dice.randint(0, 1)] = dice.choice(["", "a", "é", " ", "𝒳"])
    return "".join(letters)


@pytest.mark.parametrize("seed", range(3))
def test_closest_names_equal_comparing_all(spark, seed):
    dice = random.Random(seed)
    known = {"".join(dice.choice("ab ") for _ in range(dice.choice([0, 1, 8, 9, 10, 11, 19, 20, 30, 61, 120]))) for _ in range(150)}
    known |= {"aaaaaaaaaaaaaaaaaaaaaaaa", "abababababababababababab"}
    names = {mistyped(dice, name) for name in sorted(known) for _ in range(2)}
    rows = closest_names(*[spark.createDataFrame([(x,) for x in [*values, None]], "name string") for values in (names, known)]).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(row) for row in rows} == plain_closest(names, known)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggested_aliases_miss_none(spark, scale):
    root = tables_dir(scale)
    def column(table, name):
        return {row[0] for row in duckdb.sql(f"SELECT DISTINCT {name} FROM '{root}/{table}.parquet' WHERE {name} IS NOT NULL").fetchall()}
    raw = column("po_lines", "Supplier_Name_Original") | column("pr_headers", "Supplier_Name_Original") | column(
        "pr_details", "Supplier_Name_Original") | column("sourcing_suppliers", "ORIG_Supplier_Name")
    pairs = duckdb.sql(f"SELECT ORG_NAME, ORG_NAME_VARIATION FROM '{root}/org_aliases.parquet' WHERE ORG_NAME IS NOT NULL AND ORG_NAME_VARIATION IS NOT NULL").fetchall()
    unknown, canonical = raw - {x for pair in pairs for x in pair} - {""}, {pair[0] for pair in pairs}
    close = plain_closest({x.lower() for x in unknown}, {x.lower() for x in canonical})
    by_name: dict = {}
    for low, near, n in close:
        by_name.setdefault(low, []).append((near, n))
    expected = {(name, other, n) for name in unknown for near, n in by_name.get(name.lower(), []) for other in canonical if other.lower() == near}
    found = {tuple(row) for row in queries.suggest_aliases(spark, root).collect()}
    assert found == expected and found


def table(spark, name: str, *rows: dict):
    """Rows of an input table; columns not given are NULL."""
    schema = INPUT_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in rows], schema)


def test_master_record_with_ties_and_several_aliases(spark):
    aliases = table(spark, "org_aliases", {"ORG_NAME": "Acme", "ORG_NAME_VARIATION": "acme inc"}, {"ORG_NAME": "Acme", "ORG_NAME_VARIATION": "acme inc"},
                    {"ORG_NAME": "Apex", "ORG_NAME_VARIATION": "acme inc"}, {"ORG_NAME": None, "ORG_NAME_VARIATION": "Acme"})
    po = table(spark, "po_lines", *[{"Supplier_Name_Original": "acme inc", "ClientID": 1, "Practice": "IT", "Category": c} for c in ("b", "b", "a", "a")],
               {"Supplier_Name_Original": "Acme", "ClientID": 2, "Practice": ""}, {"Supplier_Name_Original": "Dummy Vendor", "ClientID": 2}, {"ClientID": 3})
    detail = table(spark, "sourcing_suppliers", {"ProjectID": 7, "ORIG_Supplier_Name": "Acme"}, {"ProjectID": 8, "ORIG_Supplier_Name": "Acme"})
    summary = table(spark, "sourcing_projects", *[{"ProjectID": "7", "ClientID": c} for c in ("1", "1", "9")])
    none = [table(spark, name) for name in ("invoice_spend", "pr_headers")]
    rows = suppliers.supplier_master(none[0], po, none[1], detail, summary, aliases).collect()
    # Acme: four aliased lines, one of its own, two projects' rows and one without a project.
    assert {row[0]: tuple(row)[1:] for row in rows} == {
        "Acme": (2, 3, "UNAVAILABLE", "UNAVAILABLE", "UNAVAILABLE", 4), "Apex": (1, 1, "IT", "a", "UNAVAILABLE", 2)}


def test_shortlist_leaves_out_members_and_orders_ties(spark):
    project = {"Sub_Category": "Laptops", "Region": "EMEA", "Project_status": "Completed"}
    summary = table(spark, "sourcing_projects", *[project | {"ProjectID": str(i)} for i in (1, 2)], project | {"ProjectID": "3", "Region": "EMEA;APAC"},
                    project | {"ProjectID": "10", "Project_status": "In Progress"}, project | {"ProjectID": "11", "Project_status": "In Progress", "Region": None},
                    project | {"ProjectID": "12", "Project_status": "In Progress", "Sub_Category": ""})
    won = [(1, "A"), (2, "A"), (1, "B"), (3, "C"), (1, "D"), (2, "D"), (1, "Dummy"), (3, "E")]
    detail = table(spark, "sourcing_suppliers", *[{"ProjectID": i, "ORIG_Supplier_Name": name, "Award_status": 1} for i, name in won + won[:2]],
                   {"ProjectID": 10, "ORIG_Supplier_Name": "A"}, {"ProjectID": 2, "ORIG_Supplier_Name": "F", "Award_status": 0})
    rows = suppliers.supplier_shortlist(summary, detail, table(spark, "org_aliases"), size=3).collect()
    found = {(row.ProjectID, row.position): (row.Supplier_Name, row.awarded_projects, row.regional_awards) for row in rows}
    assert found == {("10", 1): ("D", 2, 2), ("10", 2): ("B", 1, 1), ("10", 3): ("C", 1, 0),
                     ("11", 1): ("A", 2, 0), ("11", 2): ("D", 2, 0), ("11", 3): ("B", 1, 0)}


def test_compliance_counts_a_line_once(spark):
    aliases = table(spark, "org_aliases", *[{"ORG_NAME": name, "ORG_NAME_VARIATION": raw} for raw in ("acme inc", "ACME") for name in ("Acme", "Apex")])
    summary = table(spark, "sourcing_projects", {"ProjectID": "1", "ClientID": "5", "Sub_Category": None}, {"ProjectID": "2", "ClientID": "6", "Sub_Category": "x"})
    detail = table(spark, "sourcing_suppliers", *[{"ProjectID": i, "ORIG_Supplier_Name": "acme inc", "Award_status": 1} for i in (1, 2)])
    line = {"ClientID": 5, "Supplier_Name_Original": "ACME", "Subcategory": "", "Value_PO": Decimal(30), "PO_Number": "1"}
    po = table(spark, "po_lines", line, line, line | {"Supplier_Name_Original": None, "Value_PO": Decimal(10)}, line | {"Supplier_Name_Original": "Other", "LINE_CURRENCY": "ZAR"},
               line | {"ClientID": 6})
    rows = suppliers.award_compliance(detail, summary, po, table(spark, "fx_rates"), aliases).collect()
    assert {row.ClientID: tuple(row)[1:] for row in rows} == {"5": ("UNAVAILABLE", 3, 1, 30.0, 10.0, 0.75), "6": ("x", 0, 0, 0.0, 0.0, None)}
