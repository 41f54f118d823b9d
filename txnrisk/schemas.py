"""Schemas of the tables the pipeline reads and writes."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Business columns of a transaction, in landing order.
BUSINESS_COLUMNS = ["CustomerID", "RiskScore", "TransactionAmount", "TransactionDate", "Status"]

# Header every landed CSV file is expected to carry.
BRONZE_HEADER = "TransactionID,CustomerID,RiskScore,TransactionAmount,TransactionDate,Status"

# Landed rows: the six bronze CSV columns plus the file they came in and when it landed.
LANDING = StructType([
    StructField("TransactionID", LongType()),
    StructField("CustomerID", LongType()),
    StructField("RiskScore", DoubleType()),
    StructField("TransactionAmount", DoubleType()),
    StructField("TransactionDate", StringType()),
    StructField("Status", StringType()),
    StructField("LandingFile", StringType()),
    StructField("LandedAt", TimestampType()),
])

# The six columns of a landed CSV file.
BRONZE = StructType(LANDING.fields[:6])

# Silver: one cleaned row per transaction with two audit columns.
SILVER = StructType([
    StructField("TransactionID", LongType()),
    StructField("CustomerID", LongType()),
    StructField("RiskScore", DoubleType()),
    StructField("TransactionAmount", DoubleType()),
    StructField("TransactionDate", TimestampType()),
    StructField("Status", StringType()),
    StructField("IngestionTimestamp", TimestampType()),
    StructField("SourceFileName", StringType()),
])

SILVER_COLUMNS = SILVER.fieldNames()

# Gold: risk totals per transaction timestamp and status.
GOLD = StructType([
    StructField("TransactionDate", TimestampType()),
    StructField("Status", StringType()),
    StructField("TotalFinancialAmount", DoubleType()),
    StructField("AverageRiskScore", DoubleType()),
    StructField("TotalTransactionCount", LongType()),
])

GOLD_DAILY = StructType([
    StructField("TxnDay", DateType()),
    *GOLD.fields[1:],
])

# The load-run log.
INGEST_RUNS = StructType([
    StructField("RunID", LongType()),
    StructField("Layer", StringType()),
    StructField("LandingFile", StringType()),
    StructField("StartedAt", TimestampType()),
    StructField("FinishedAt", TimestampType()),
    StructField("Outcome", StringType()),
])

STATUS_UPDATES = StructType([
    StructField("TransactionID", LongType()),
    StructField("Status", StringType()),
    StructField("UpdatedAt", TimestampType()),
    StructField("Reviewer", StringType()),
    StructField("Note", StringType()),
])

STATUS_CODES = StructType([
    StructField("Status", StringType()),
    StructField("Description", StringType()),
    StructField("IsFinal", BooleanType()),
    StructField("NeedsReview", BooleanType()),
])

LANDING_FILES = StructType([
    StructField("LandingFile", StringType()),
    StructField("Environment", StringType()),
    StructField("LandedAt", TimestampType()),
    StructField("SizeBytes", LongType()),
    StructField("HeaderLine", StringType()),
])
