"""The validation rules and text parsing written as portable SQL text.

These fragments state, in plain SQL that DuckDB also runs, what the
DataFrame expressions of the library compute; the modules that hold a report
compose them into that report's check SQL, used to cross-check the Spark
plan on a second engine.
"""

# Row rules of the three datasets.
USERS_RULE = "(user_id IS NOT NULL AND age > 0 AND length(signup_date) = 10)"
TRANSACTIONS_RULE = "(price > 0 AND quantity > 0 AND abs(total - price * quantity) <= 0.05 * total)"
CLICKS_RULE = "(event_id IS NOT NULL AND user_id IS NOT NULL AND length(ts) >= 20)"

USERS_COLUMNS = "user_id, signup_date, country, age, signup_channel"
TRANSACTIONS_COLUMNS = ("transaction_id, user_id, item_id, item_category, price, quantity, total, "
                        "currency, payment_type, created_at")
CLICKS_COLUMNS = "event_id, user_id, page, action, ts"


def instant(x: str) -> str:
    """SQL for the UTC instant of an ISO text (NULL when it doesn't parse)."""
    return (
        f"(CASE WHEN regexp_full_match({x}, "
        r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') "
        f"THEN (try_cast(CASE WHEN regexp_matches({x}, "
        r"'(Z|[+-]\d{2}:\d{2})$') "
        f"THEN {x} ELSE {x} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"
    )


def zoned_instant(x: str) -> str:
    """SQL for the UTC instant of an ISO text with a zone (NULL without one)."""
    return rf"(CASE WHEN regexp_matches({x}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {instant(x)} END)"


def iso_date(x: str) -> str:
    """SQL for a yyyy-MM-dd text as a date (NULL for other forms)."""
    return rf"(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_cast({x} AS DATE) END)"


def cents(x: str) -> str:
    """SQL for an amount rounded to cents, NULL when NaN or infinite."""
    return f"(CASE WHEN isfinite({x}) THEN CAST({x} AS DECIMAL(38,2)) END)"


def revenue(x: str) -> str:
    """SQL for the exact cent sum of amounts, as a double."""
    return f"CAST(sum({cents(x)}) AS DOUBLE)"


def label(x: str) -> str:
    return f"lower(trim({x}))"


def page(x: str) -> str:
    p = f"lower(trim(split_part({x}, '?', 1)))"
    return f"(CASE WHEN length({p}) > 1 AND suffix({p}, '/') THEN left({p}, length({p}) - 1) ELSE {p} END)"
