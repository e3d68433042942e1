"""Declared schemas of the landed tables.

Reading with a declared schema (never inferring one) keeps types stable when a
file is empty or a column is all null, and lets the Parquet reader prune columns
and push filters down.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)
SUM_MONEY = T.DecimalType(28, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INVOICES = _schema(
    ("invoice_id", T.LongType()),
    ("org_id", T.LongType()),
    ("invoice_number", T.StringType()),
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("status", T.StringType()),
    ("date", T.DateType()),
    ("due_date", T.DateType()),
    ("currency_code", T.StringType()),
    ("exchange_rate", RATE),
    ("total", MONEY),
    ("balance", MONEY),
    ("notes", T.StringType()),
    ("last_modified_time", T.TimestampType()),
)

BILLS = _schema(
    ("bill_id", T.LongType()),
    ("org_id", T.LongType()),
    ("bill_number", T.StringType()),
    ("vendor_id", T.LongType()),
    ("vendor_name", T.StringType()),
    ("status", T.StringType()),
    ("date", T.DateType()),
    ("due_date", T.DateType()),
    ("currency_code", T.StringType()),
    ("exchange_rate", RATE),
    ("total", MONEY),
    ("balance", MONEY),
    ("reference_number", T.StringType()),
    ("last_modified_time", T.TimestampType()),
)

VENDOR_PAYMENTS = _schema(
    ("payment_id", T.LongType()),
    ("org_id", T.LongType()),
    ("vendor_id", T.LongType()),
    ("bill_id", T.LongType()),
    ("payment_date", T.DateType()),
    ("amount", MONEY),
    ("payment_mode", T.StringType()),
    ("reference_number", T.StringType()),
    ("last_modified_time", T.TimestampType()),
)

VENDOR_CREDITS = _schema(
    ("vendor_credit_id", T.LongType()),
    ("org_id", T.LongType()),
    ("vendor_id", T.LongType()),
    ("vendor_credit_number", T.StringType()),
    ("date", T.DateType()),
    ("status", T.StringType()),
    ("total", MONEY),
    ("balance", MONEY),
)

CREDIT_APPLICATIONS = _schema(
    ("vendor_credit_id", T.LongType()),
    ("org_id", T.LongType()),
    ("bill_id", T.LongType()),
    ("credit_amount", MONEY),
    ("date", T.DateType()),
)

CUSTOMER_PAYMENTS = _schema(
    ("payment_id", T.LongType()),
    ("org_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("invoice_id", T.LongType()),
    ("payment_number", T.StringType()),
    ("date", T.DateType()),
    ("amount", MONEY),
    ("payment_mode", T.StringType()),
    ("description", T.StringType()),
    ("last_modified_time", T.TimestampType()),
)

CREDIT_NOTES = _schema(
    ("creditnote_id", T.LongType()),
    ("org_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("invoice_id", T.LongType()),
    ("creditnote_number", T.StringType()),
    ("date", T.DateType()),
    ("status", T.StringType()),
    ("total", MONEY),
    ("balance", MONEY),
    ("reason", T.StringType()),
)

EXPENSES = _schema(
    ("expense_id", T.LongType()),
    ("org_id", T.LongType()),
    ("account_id", T.LongType()),
    ("account_name", T.StringType()),
    ("vendor_id", T.LongType()),
    ("date", T.DateType()),
    ("amount", MONEY),
    ("total", MONEY),
    ("currency_code", T.StringType()),
    ("is_billable", T.BooleanType()),
    ("description", T.StringType()),
    ("last_modified_time", T.TimestampType()),
)

CHART_OF_ACCOUNTS = _schema(
    ("account_id", T.LongType()),
    ("org_id", T.LongType()),
    ("account_name", T.StringType()),
    ("account_code", T.StringType()),
    ("account_type", T.StringType()),
    ("account_group", T.StringType()),
    ("parent_account_id", T.LongType()),
    ("depth", T.IntegerType()),
    ("is_active", T.BooleanType()),
    ("current_balance", MONEY),
    ("last_modified_time", T.TimestampType()),
)

LEDGER_POSTINGS = _schema(
    ("posting_id", T.LongType()),
    ("org_id", T.LongType()),
    ("account_id", T.LongType()),
    ("date", T.DateType()),
    ("report_type", T.StringType()),
    ("basis", T.StringType()),
    ("name_path", T.ArrayType(T.StringType(), True)),
    ("amount", MONEY),
    ("source_type", T.StringType()),
    ("posted_time", T.TimestampType()),
)

REPORT_DOCUMENTS = _schema(
    ("report_id", T.LongType()),
    ("org_id", T.LongType()),
    ("report_type", T.StringType()),
    ("basis", T.StringType()),
    ("from_date", T.DateType()),
    ("to_date", T.DateType()),
    ("fetched_time", T.TimestampType()),
    ("body", T.StringType()),
)

TABLES = {
    "invoices": INVOICES,
    "bills": BILLS,
    "vendor_payments": VENDOR_PAYMENTS,
    "vendor_credits": VENDOR_CREDITS,
    "credit_applications": CREDIT_APPLICATIONS,
    "customer_payments": CUSTOMER_PAYMENTS,
    "credit_notes": CREDIT_NOTES,
    "expenses": EXPENSES,
    "chart_of_accounts": CHART_OF_ACCOUNTS,
    "ledger_postings": LEDGER_POSTINGS,
    "report_documents": REPORT_DOCUMENTS,
}

# Node table of a flattened report: one row per account-tree node.
REPORT_NODES = _schema(
    ("report_id", T.LongType()),
    ("org_id", T.LongType()),
    ("report_type", T.StringType()),
    ("basis", T.StringType()),
    ("from_date", T.DateType()),
    ("to_date", T.DateType()),
    ("line_no", T.IntegerType()),
    ("parent_line_no", T.IntegerType()),
    ("depth", T.IntegerType()),
    ("name", T.StringType()),
    ("total_label", T.StringType()),
    ("label", T.StringType()),
    ("total", MONEY),
    ("is_group", T.BooleanType()),
    ("account_id", T.StringType()),
)
