"""Column expressions shared by the operators (all JVM-side built-ins)."""

from corpforest.functions.text import (
    branch_line,
    company_description,
    ownership_label,
    python_literal,
)

__all__ = ["branch_line", "company_description", "ownership_label", "python_literal"]
