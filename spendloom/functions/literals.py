"""Literals for use inside SQL expressions."""

import json
from collections.abc import Sequence


def array_literal_sql(values: Sequence[float], element_type: str = "DOUBLE") -> str:
    """Build SQL for a constant array, encoded as JSON to avoid one plan node per element."""
    return f"from_json('{json.dumps(values)}', 'ARRAY<{element_type}>')"
