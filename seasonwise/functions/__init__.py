"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation with no Python on the
executors.
"""

from seasonwise.functions.keys import compose_key, split_key_part
from seasonwise.functions.numbers import (
    cap_at,
    discounted,
    lenient_double,
    round_half_up,
)
from seasonwise.functions.yearweek import (
    is_six_digits,
    period_number,
    week_number,
    week_text,
    year_number,
)

__all__ = [
    "cap_at",
    "compose_key",
    "discounted",
    "is_six_digits",
    "lenient_double",
    "period_number",
    "round_half_up",
    "split_key_part",
    "week_number",
    "week_text",
    "year_number",
]
