"""Hash keys and composite keys derived from id columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, keys: Sequence[str]) -> Column:
    """Return the hex MD5 of ``<seed>:<key>:...``, a random ordering stable across partitioning, retries and engines."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *keys))


def composite_key(major: str, minor: str, base: int) -> Column:
    """Encode two ids as ``major * base + minor``, or null if that would overflow or collide with another pair."""
    key_sql = f"try_add(try_multiply(bigint(`{major}`), {base}), `{minor}`)"
    return F.expr(f"if(`{minor}` >= 0 AND `{minor}` < {base}, {key_sql}, NULL)")
