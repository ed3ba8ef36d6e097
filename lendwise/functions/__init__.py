"""Column expressions and reusable DataFrame building blocks."""

from lendwise.functions.columns import (
    as_date,
    month_text,
    open_loans,
    trimmed_length,
    with_loan_branch,
)
from lendwise.functions.sequence import dense_ids, number_in_order

__all__ = [
    "as_date", "month_text", "open_loans",
    "trimmed_length", "with_loan_branch", "dense_ids", "number_in_order",
]
