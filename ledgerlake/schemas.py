"""Declared schemas of the raw zone.

Streaming readers use these instead of inferring from files, so a job can
start on an empty folder and a schema drift in a later file fails loudly
instead of silently changing state layouts.  Every column is nullable: Parquet
does not keep non-null declarations, and each operator defines its own null
behaviour.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CONDOMINIUMS = _schema(
    ("condominium_id", LongType()),
    ("name", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("created_date", DateType()),
)

RESIDENTS = _schema(
    ("resident_id", LongType()),
    ("name", StringType()),
    ("condominium_id", LongType()),
    ("registration_date", DateType()),
    ("email", StringType()),
    ("extracted_at", TimestampType()),
)

DWELLINGS = _schema(
    ("property_id", LongType()),
    ("property_type", StringType()),
    ("condominium_id", LongType()),
    ("property_value", MONEY),
    ("extracted_at", TimestampType()),
)

TRANSACTIONS = _schema(
    ("transaction_id", LongType()),
    ("property_id", LongType()),
    ("resident_id", LongType()),
    ("transaction_date", DateType()),
    ("amount", MONEY),
    ("landed_at", TimestampType()),
)

API_RESPONSES = _schema(
    ("response_id", LongType()),
    ("url", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
    ("fetched_at", TimestampType()),
)

FEE_FILE_LINES = _schema(
    ("file_name", StringType()),
    ("line_number", IntegerType()),
    ("line", StringType()),
)

# One decoded maintenance ticket.
TICKET = _schema(
    ("id", LongType()),
    ("owner", LongType()),
    ("label", StringType()),
    ("done", BooleanType()),
    ("notes", StringType()),
)

# One typed fee charge.
FEE_CHARGE = _schema(
    ("charge_id", LongType()),
    ("property_id", LongType()),
    ("due_date", DateType()),
    ("amount", MONEY),
    ("payer", StringType()),
    ("status", StringType()),
)

RAW_TABLES = {
    "condominiums": CONDOMINIUMS,
    "residents": RESIDENTS,
    "dwellings": DWELLINGS,
    "property_transactions": TRANSACTIONS,
    "api_responses": API_RESPONSES,
    "fee_file_lines": FEE_FILE_LINES,
}
