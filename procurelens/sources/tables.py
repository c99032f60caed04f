"""Input table schemas and checked reads.

Each input is one Parquet dataset named ``<name>.parquet`` under a tables folder
(a single file or a folder of part files). Reads check that every column a job needs
exists with the expected type, then project to exactly those columns so the scan
reads nothing else.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
L = LongType()
TS = TimestampNTZType()
MONEY = DecimalType(38, 9)
RATE = DecimalType(18, 8)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DIMS_PO = (("Region", S), ("Country", S), ("Practice", S), ("Category", S), ("Subcategory", S))

INPUT_SCHEMAS: dict[str, StructType] = {
    "invoice_spend": _schema(
        ("CUSTOMER_PARTY_ID", L), ("NORMALIZED_SUPPLIER_NAME", S), ("TOTAL_SPEND", S),
        ("LOCATION_REGION", S), ("LOCATION_COUNTRY", S), ("PRACTICE_L1_2022", S),
        ("CATEGORY_L2_2022", S), ("SUBCATEGORY_L3_2022", S), ("FLAG_AID_STATUS", S),
        ("FLAG_PRIORITY", S), ("FLAG_REMOVED_CLIENTS", S), ("FLAG_SPEND_LEGIT", S)),
    "po_lines": _schema(
        ("ClientID", L), ("PO_Number", S), ("Supplier_Name_Original", S), *DIMS_PO,
        ("PO_CREATED_DATE", TS), ("LINE_CURRENCY", S), ("Value_PO", MONEY), ("PO_Date", TS)),
    "fx_rates": _schema(("FROM_CUR", S), ("EFFDT", TS), ("RATE_MULT", RATE)),
    "org_aliases": _schema(("ORG_NAME", S), ("ORG_NAME_VARIATION", S)),
    "pr_headers": _schema(
        ("ClientID", S), ("PR_Number", S), ("Supplier_Name_Original", S), ("Supplier_Id", L),
        *DIMS_PO, ("Value_PR_USD", MONEY), ("PR_Completion_Date", TS)),
    "pr_details": _schema(
        ("ClientID", S), ("PR_Number", S), ("PR_Line", L), ("Supplier_Name_Original", S),
        *DIMS_PO, ("Value_PR_USD", MONEY), ("PR_Completion_Date", TS)),
    "sourcing_projects": _schema(
        ("ProjectID", S), ("ClientID", S), ("Project_status", S), ("Project_type", S),
        ("Region", S), ("Country", S), ("Practice", S), ("Category", S), ("Sub_Category", S),
        ("Total_Spend_Project_USD", MONEY), ("Addressable_Spend_USD", MONEY)),
    "sourcing_suppliers": _schema(
        ("ProjectID", L), ("ORIG_Supplier_Name", S), ("Incumbent_status", L),
        ("Preferred_status", L), ("RFP_Invite_status", L), ("Invited_Reason", S),
        ("Participated_status", L), ("Participated_Reason", S), ("Award_status", L),
        ("Award_Reason", S), ("Total_awarded_spend_USD", MONEY), ("Project_savings_USD", MONEY)),
    "sourcing_contacts": _schema(
        ("ProjectID", L), ("Supplier_Contact_Name", S), ("Supplier_Contact_Email", S),
        ("Supplier_Contact_Phone", S), ("Supplier_Contact_Location", S)),
    "supplier_lists": _schema(
        ("list_name", S), ("Supplier_Name", S), ("Practice", S), ("Category", S),
        ("Subcategory", S), ("Region", S), ("Country", S)),
}


DBL = DoubleType()
BOOL = BooleanType()
DIMS5 = (("Practice", S), ("Category", S), ("Subcategory", S), ("Region", S), ("Country", S))

# Declared schemas of the written tables, in column order.
OUTPUT_SCHEMAS: dict[str, StructType] = {
    "spend": _schema(
        ("Client_ID", S), ("Supplier_Name_Normalized", S), ("Spend", DBL), ("Region", S), ("Country", S),
        ("Practice", S), ("Category", S), ("Subcategory", S), ("Spend_Percentage", DBL)),
    "po": _schema(
        ("ClientID", L), ("PO_Number", S), ("Supplier_Name_Original", S), ("Supplier_Name_Normalized", S),
        ("Region", S), ("Country", S), ("PO_CREATED_DATE", TS), ("LINE_CURRENCY", S), ("Value_PO", DBL),
        ("Value_PO_converted", DBL), ("rate_multiplier", DBL), ("effective_at", TS), ("PO_Date", TS),
        ("PO_Count_Percentage", DBL), ("Practice", S), ("Category", S), ("Subcategory", S)),
    "pr": _schema(
        ("ClientID", S), ("PR_Number", S), ("Supplier_Name_Original", S), ("Supplier_Name_Normalized", S),
        ("Region", S), ("Country", S), ("Value_PR_USD", DBL), ("PR_Completion_Date", TS),
        ("PR_Count_Percentage", DBL), ("Practice", S), ("Category", S), ("Subcategory", S)),
    "s2c": _schema(
        ("ProjectID", S), ("ClientID", S), ("Project_status", S), ("Project_type", S), ("Region", S),
        ("Country", S), ("Practice", S), ("Category", S), ("Sub_Category", S),
        ("Total_Spend_Project_USD", MONEY), ("Addressable_Spend_USD", MONEY), ("Supplier_Name", S),
        ("Incumbent_status", L), ("Preferred_status", L), ("RFP_Invite_status", L), ("Invited_Reason", S),
        ("Participated_status", L), ("Participated_Reason", S), ("Award_status", L), ("Award_Reason", S),
        ("Total_awarded_spend_USD", MONEY), ("Project_savings_USD", MONEY), ("Supplier_Contact_Name", S),
        ("Supplier_Contact_Email", S), ("Supplier_Contact_Phone", S), ("Supplier_Contact_Location", S)),
    "scorecard": _schema(
        ("Supplier_Name_Normalized", S), *DIMS5, ("is_normalized", BOOL),
        ("Total_Spend", DBL), ("Spend_Clients_Num", L), ("Average_Spend_per_Client_Num", DBL), ("Spend_Invoice_Num", L),
        ("Number_of_projects_S2C", L), ("Number_of_clients_projects_exec_S2C", L),
        *[(name, DBL) for name in (
            "Total_Spend_S2C", "Total_Addressable_Spend_S2C", "Total_Savings_S2C", "Percentage_Savings_S2C",
            "Average_Spend_Per_Project_S2C", "Average_Addressable_Spend_Per_Project_S2C")],
        *[(name, L) for name in (
            "Incumbent_Projects_Num_S2C", "Incumbent_Awarded_Projects_Num_S2C", "Incumbent_Unawarded_Projects_Num_S2C",
            "Unincumbent_Invited_Projects_Num_S2C", "Unincumbent_Projects_Num_S2C",
            "Unincumbent_Awarded_Projects_Num_S2C", "Unincumbent_Unwarded_Projects_Num_S2C")],
        *[(name, DBL) for name in (
            "Incumbent_Supplier_Spend_Percentage_S2C", "Incumbent_Awarded_Spend_Percentage_S2C",
            "Incumbent_Unawarded_Spend_Percentage_S2C", "Unincumbent_Supplier_Spend_Percentage_S2C",
            "Unincumbent_Awarded_Spend_Percentage_S2C", "Unincumbent_Unawarded_Spend_Percentage_S2C",
            "Awarded_Invited_Supplier_Percentage_S2C")],
        *[field for kind in ("PO", "PR") for field in (
            (f"Total_{kind}_Num_P2P", L), (f"Total_{kind}_Client_Num_P2P", L),
            (f"Average_{kind}_per_Client_Num_P2P", DBL), (f"Total_{kind}_Value_Num_P2P", DBL))],
        *[(name, BOOL) for name in ("is_in_S2C", "is_in_Spend", "is_in_P2PPO", "is_in_P2PPR", "is_Outlier")],
        ("Cumulative_Spend", DBL),
        *[(name, BOOL) for name in (
            "is_Incumbent_Outlier", "is_Incumbent_Awarded_Outlier", "is_Incumbent_Unawarded_Outlier",
            "is_Unincumbent_Outlier", "is_Unincumbent_Awarded_Outlier", "is_Unincumbent_Unawarded_Outlier")],
        ("Awarded_Projects_Num_S2C", L), ("Invited_Projects_Num_S2C", L)),
}


# Inputs that only some queries read and that not every delivery holds.
EXTRA_SCHEMAS: dict[str, StructType] = {
    "supplier_invoices": _schema(
        ("Invoice_ID", L), ("ClientID", L), ("Invoice_Number", S), ("Invoice_Date", TS), ("Supplier_Name_Original", S),
        ("PO_Number", S), ("Practice", S), ("Category", S), ("Subcategory", S), ("Region", S), ("Country", S),
        ("Invoice_Currency", S), ("Invoice_Amount", MONEY), ("Value_Invoice_USD", MONEY)),
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the fields of ``schema`` in order, cast to their declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"result lacks declared columns: {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the tables folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Check that ``df`` has every field of ``schema`` with its type; project to them.

    Raises ``ValueError`` naming every missing or mistyped column, so a job fails
    before it writes anything.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the tables folder ``root`` holds table ``name``."""
    try:
        spark.read.parquet(table_path(root, name))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read input table ``name`` from ``root``; checked and projected unless ``check`` is off."""
    df = spark.read.parquet(table_path(root, name))
    schema = INPUT_SCHEMAS.get(name) or EXTRA_SCHEMAS.get(name)
    if check and schema:
        return require_columns(df, schema, name)
    return df


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` as a file stream with its declared schema.

    A table stored as one file is streamed from its folder with a file-name filter,
    since a file stream needs a folder to watch.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(jpath):
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)

