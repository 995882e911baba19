"""Text-building column expressions.

All of them are compositions of Spark built-in functions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Fixed texts of the company description and of the tree report.
OWNER_PREFIX = "owner of "
OWNER_SUFFIX = " land parcels"
FIELD_SEPARATOR = " ;"
NO_LAND_TEXT = " No information about land parcels ownership number"
MISSING_DESCRIPTION = "None"
# Branch marks of the tree report: a node with children, and a leaf.
MARK_WITH_CHILDREN = "├──"  # '├──'
MARK_LEAF = "└──"  # '└──'

# Characters that Python's repr() escapes in a string literal: the backslash,
# quotes, and every non-printable character (Unicode categories C* and Z*
# except the plain space).
_NEEDS_ESCAPE = r"[\\'\p{C}\p{Z}&&[^ ]]|\\|'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ownership_label(count: Column | str) -> Column:
    """'owner of <n> land parcels' -- plural even for one parcel."""
    return F.concat(F.lit(OWNER_PREFIX), _col(count).cast("string"), F.lit(OWNER_SUFFIX))


def company_description(company_id: Column | str, name: Column | str,
                        parcel_count: Column | str) -> Column:
    """'<id> ;<name> ;owner of <n> land parcels', or the no-land sentence.

    NULL when the id or the name is NULL (``concat`` propagates NULLs).  A
    missing or zero count selects the fallback sentence, which alone has a
    space after the separator.
    """
    n = _col(parcel_count)
    tail = F.when(n > 0, ownership_label(n)).otherwise(F.lit(NO_LAND_TEXT))
    return F.concat(_col(company_id), F.lit(FIELD_SEPARATOR), _col(name),
                    F.lit(FIELD_SEPARATOR), tail)


def branch_line(depth: Column | str, is_leaf: Column | str,
                description: Column | str) -> Column:
    """One report line: the branch mark repeated ``depth`` times, a space, the text.

    The mark tells whether the node has children, not whether it is the last
    sibling; a NULL description prints as 'None'.
    """
    mark = F.when(_col(is_leaf), F.lit(MARK_LEAF)).otherwise(F.lit(MARK_WITH_CHILDREN))
    return F.concat(F.repeat(mark, _col(depth)), F.lit(" "),
                    F.coalesce(_col(description), F.lit(MISSING_DESCRIPTION)))


def python_literal(value: Column | str) -> Column:
    """The string written as a Python 3 literal, exactly as ``repr(str)`` does.

    Single quotes, or double quotes when the text holds a single quote and no
    double quote.  Backslashes, the chosen quote, tab, line feed and carriage
    return get their short escapes; other non-printable characters become
    ``\\xhh``, ``\\uhhhh`` or ``\\Uhhhhhhhh``.  Plain ids take the fast branch.
    """
    v = _col(value)
    quote = F.when(F.instr(v, "'") > 0, F.when(F.instr(v, '"') == 0, F.lit('"'))
                   .otherwise(F.lit("'"))).otherwise(F.lit("'"))

    def escape(c: Column) -> Column:
        code = F.ascii(c)
        hexcode = F.lower(F.hex(code))
        return (F.when(c == "\\", F.lit("\\\\"))
                .when(c == quote, F.concat(F.lit("\\"), quote))
                .when(c == "\t", F.lit("\\t"))
                .when(c == "\n", F.lit("\\n"))
                .when(c == "\r", F.lit("\\r"))
                .when(c.rlike(r"^[\p{C}\p{Z}&&[^ ]]$"),
                      F.when(code < 256, F.concat(F.lit("\\x"), F.lpad(hexcode, 2, "0")))
                      .when(code < 65536, F.concat(F.lit("\\u"), F.lpad(hexcode, 4, "0")))
                      .otherwise(F.concat(F.lit("\\U"), F.lpad(hexcode, 8, "0"))))
                .otherwise(c))

    slow = F.concat(quote, F.array_join(F.transform(F.split(v, ""), escape), ""), quote)
    fast = F.concat(F.lit("'"), v, F.lit("'"))
    return F.when(v.rlike(_NEEDS_ESCAPE), slow).otherwise(fast)


# Code points the JVM's Unicode tables leave unassigned.  Python may know
# them (a newer Unicode version), so their literal is taken from Python itself.
_JVM_UNASSIGNED = r"\p{Cn}"


def _repr_udf():
    """Vectorized ``repr`` of strings; local definition so it ships by value."""
    def literal(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else repr(v))

    return F.pandas_udf(literal, StringType())


_REPR = _repr_udf()


def with_python_literal(df, value_col: str, out_col: str):
    """Add ``out_col`` = ``value_col`` written as a Python literal, exactly as ``repr``.

    Rows are split: the rare values holding code points unknown to the JVM go
    through Python's own ``repr``; all others use the built-in expression.
    """
    rare = F.col(value_col).rlike(_JVM_UNASSIGNED)
    common = df.where(~rare | rare.isNull()).withColumn(out_col, python_literal(value_col))
    odd = df.where(rare).withColumn(out_col, _REPR(F.col(value_col)))
    return common.unionByName(odd)
