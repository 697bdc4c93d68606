"""Row-set comparison with a relative tolerance on doubles."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def same_rows(got, want, rel=1e-9, abs_tol=1e-9):
    """Compare two lists of tuples as multisets; returns (ok, message)."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"rows differ: {a} vs {b}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"rows differ: {a} vs {b}"
            elif x != y:
                return False, f"rows differ: {a} vs {b}"
    return True, ""
