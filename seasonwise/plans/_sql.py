"""SQL text shared by the reference queries of several job modules."""

from __future__ import annotations

# The lenient number parsing of ``functions.lenient_double`` in DuckDB SQL:
# trimmed plain decimal numbers, NaN and signed Infinity; anything else null.
_LENIENT = """CASE
  WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
    THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)
  WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) = 'nan' THEN CAST('NaN' AS DOUBLE)
  WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE)
  WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) = '-infinity' THEN CAST('-Infinity' AS DOUBLE)
END"""


def lenient_sql(column: str) -> str:
    """DuckDB text of the lenient number parsing of ``column``."""
    return _LENIENT.format(c=column)
