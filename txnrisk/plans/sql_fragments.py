"""DuckDB SQL fragments used to state expected results of jobs in plain SQL.

They express the same rules as the Spark column functions: date parsing, status reading,
exact rounded sums and means, and the latest-version order of landed rows.
"""


def parsed_date(col: str) -> str:
    """Parsed UTC timestamp of landed date text (null when it does not parse)."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, "
        r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') "
        f"THEN try_cast(replace({t}, 'T', ' ') || CASE WHEN length({t}) = 10 THEN ' 00:00:00' ELSE '' END "
        f"|| '+00' AS TIMESTAMPTZ) END)"
    )


def status_key(col: str) -> str:
    return f"upper(replace(trim({col}), ' ', '_'))"


def known_status(col: str) -> str:
    """Approved, Pending or Flagged_Review in canonical spelling, else null."""
    k = status_key(col)
    return (
        f"(CASE {k} WHEN 'APPROVED' THEN 'Approved' WHEN 'PENDING' THEN 'Pending' "
        f"WHEN 'FLAGGED_REVIEW' THEN 'Flagged_Review' END)"
    )


def exact_sum(col: str, scale: int = 2) -> str:
    return (
        f"(CASE WHEN bool_or(isnan({col})) THEN 'NaN'::DOUBLE "
        f"ELSE round(sum(try_cast({col} AS DECIMAL(38,10))), {scale})::DOUBLE END)"
    )


def exact_mean(col: str, scale: int = 4) -> str:
    """Mean rounded half away from zero, by integer arithmetic on the exact sum."""
    k = f"(sum(try_cast({col} AS DECIMAL(38,10))) * 10000000000)::HUGEINT"
    n = f"count({col})"
    d = 10 ** (10 - scale)
    return (
        f"(CASE WHEN bool_or(isnan({col})) THEN 'NaN'::DOUBLE "
        f"WHEN {n} = 0 THEN NULL "
        f"ELSE sign({k}) * ((abs({k}) * 2 + {n} * {d}) // (2 * {n} * {d}))::DOUBLE / {10 ** scale} END)"
    )


def utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


LATEST_ORDER = (
    "LandedAt DESC NULLS LAST, ParsedDate DESC NULLS LAST, TransactionAmount DESC NULLS LAST, "
    "RiskScore DESC NULLS LAST, Status DESC NULLS LAST, CustomerID DESC NULLS LAST, "
    "LandingFile DESC NULLS LAST, TransactionDate DESC NULLS LAST"
)


def latest_versions(source: str = "risk_landing") -> str:
    """Each non-null ID's latest landed version with its parsed date as ParsedDate."""
    return (
        f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY TransactionID "
        f"ORDER BY {LATEST_ORDER}) AS rn FROM (SELECT *, {parsed_date('TransactionDate')} AS ParsedDate "
        f"FROM {source} WHERE TransactionID IS NOT NULL)) WHERE rn = 1)"
    )
