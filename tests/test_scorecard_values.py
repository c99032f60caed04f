"""Scorecard values worked out by hand from small curated tables made up for the test."""

import pytest

from procurelens.plans.scorecard import supplier_scorecard
from procurelens.sources.tables import INPUT_SCHEMAS, OUTPUT_SCHEMAS

PLACE = {"Practice": "IT", "Category": "Hardware", "Region": "EMEA", "Country": "Spain"}


def table(spark, schema, *rows: dict):
    types = {field.name: field.dataType.typeName() for field in schema}
    from decimal import Decimal
    def value(name, given):
        return Decimal(given) if given is not None and types[name] == "decimal" else given
    return spark.createDataFrame([tuple(value(name, row.get(name)) for name in schema.names) for row in rows], schema)


@pytest.fixture(scope="module")
def card(spark):
    project = PLACE | {"Sub_Category": "Laptops", "Supplier_Name": "Acme"}
    s2c = table(spark, OUTPUT_SCHEMAS["s2c"],
                # Project 1 has two contacts, so its row comes twice and its money counts twice.
                *[project | {"ProjectID": "1", "ClientID": "7", "Incumbent_status": 1, "Award_status": 1, "Total_Spend_Project_USD": 100,
                             "Addressable_Spend_USD": 40, "Project_savings_USD": 50, "Supplier_Contact_Name": c} for c in "ab"],
                project | {"ProjectID": "2", "ClientID": "8", "Incumbent_status": 1, "Award_status": 0, "RFP_Invite_status": 1,
                           "Addressable_Spend_USD": 0, "Project_savings_USD": 5},
                project | {"ProjectID": "2", "ClientID": "9", "Incumbent_status": 1, "Award_status": None},
                project | {"ProjectID": "3", "ClientID": "7", "Supplier_Name": "Zen", "Award_status": 1},
                project | {"ProjectID": "4", "ClientID": "7", "Supplier_Name": "Outside", "Award_status": 1})
    grain = PLACE | {"Subcategory": "Laptops", "Supplier_Name_Normalized": "Acme"}
    spend = table(spark, OUTPUT_SCHEMAS["spend"], grain | {"Client_ID": "7", "Spend": 10.0}, grain | {"Client_ID": "7", "Spend": None},
                  grain | {"Client_ID": "8", "Spend": 5.0}, grain | {"Client_ID": "8", "Spend": 1000.0, "Country": "France"})
    order = grain | {"ClientID": 7, "PO_Number": "p", "Value_PO": 9.0}
    po = table(spark, OUTPUT_SCHEMAS["po"], order, order, order | {"Value_PO_converted": 0.0}, order | {"PO_Number": "q", "Value_PO": 1.0})
    lists = table(spark, INPUT_SCHEMAS["supplier_lists"], *[
        PLACE | {"list_name": name, "Supplier_Name": who, "Subcategory": "Laptops"}
        for name, who in (("S2C", "Acme"), ("Spend", "Acme"), ("S2C", "Zen"), ("P2PPO", "Nobody"), ("P2PPO", "Dummy"), ("P2PPO", ""))])
    aliases = table(spark, INPUT_SCHEMAS["org_aliases"], {"ORG_NAME": "Zen", "ORG_NAME_VARIATION": "zen"})
    rows = supplier_scorecard(spend, s2c, po, table(spark, OUTPUT_SCHEMAS["pr"]), aliases, lists).collect()
    return {row.Supplier_Name_Normalized: row for row in rows}


def test_rows_are_those_of_the_lists(card):
    assert set(card) == {"Acme", "Zen", "Nobody", "UNKNOWN"}  # neither the placeholder nor facts outside the lists
    assert (card["Zen"].is_normalized, card["Acme"].is_normalized) == (True, False)
    assert (card["Acme"].is_in_S2C, card["Acme"].is_in_Spend, card["Acme"].is_in_P2PPO) == (True, True, False)


def test_spend_and_orders(card):
    acme = card["Acme"]
    assert (acme.Total_Spend, acme.Spend_Clients_Num, acme.Spend_Invoice_Num, acme.Average_Spend_per_Client_Num) == (15.0, 2, 3, 7.5)
    # Equal order rows count once, and a converted value of zero wins over the original.
    assert (acme.Total_PO_Num_P2P, acme.Total_PO_Value_Num_P2P, acme.Average_PO_per_Client_Num_P2P) == (2, 10.0, 2.0)
    assert acme.Total_PR_Num_P2P is None


def test_sourcing_totals_count_contact_repeats_in_sums_only(card):
    acme = card["Acme"]
    assert (acme.Number_of_projects_S2C, acme.Number_of_clients_projects_exec_S2C) == (2, 3)
    assert (acme.Total_Spend_S2C, acme.Total_Addressable_Spend_S2C, acme.Total_Savings_S2C) == (200.0, 80.0, 105.0)
    assert acme.Percentage_Savings_S2C == 105 / 80 and acme.is_Outlier
    assert acme.Cumulative_Spend == 15.0 + 200.0 + 10.0


def test_cohorts_without_rows_are_null_and_zero_spend_gives_no_ratio(card):
    acme = card["Acme"]
    assert (acme.Incumbent_Projects_Num_S2C, acme.Incumbent_Awarded_Projects_Num_S2C, acme.Incumbent_Unawarded_Projects_Num_S2C) == (2, 1, 1)
    assert acme.Unincumbent_Projects_Num_S2C is None and acme.is_Unincumbent_Outlier is None
    assert acme.Incumbent_Unawarded_Spend_Percentage_S2C is None and acme.is_Incumbent_Unawarded_Outlier  # 5 saved of 0
    assert acme.Incumbent_Awarded_Spend_Percentage_S2C == 100 / 80


def test_awards_without_invitations(card):
    assert (card["Acme"].Awarded_Projects_Num_S2C, card["Acme"].Invited_Projects_Num_S2C, card["Acme"].Awarded_Invited_Supplier_Percentage_S2C) == (1, 1, 1.0)
    assert (card["Zen"].Awarded_Projects_Num_S2C, card["Zen"].Invited_Projects_Num_S2C, card["Zen"].Awarded_Invited_Supplier_Percentage_S2C) == (1, None, None)
    nobody = card["Nobody"]
    assert (nobody.Awarded_Projects_Num_S2C, nobody.Number_of_projects_S2C, nobody.Cumulative_Spend, nobody.is_Outlier) == (None, None, 0.0, False)
