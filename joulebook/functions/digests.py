"""Row-level and table-level content hashes."""

from collections.abc import Sequence

from joulebook.functions.sql import quoted


def row_digest(columns: Sequence[str]) -> dict[str, str]:
    """Build SQL for a 128-bit row digest made of two independent 64-bit hashes.

    ``xxhash64`` skips nulls, so each value is prefixed with a null indicator. Otherwise, moving a
    value to an adjacent null column would produce the same hash.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return {
        "digest_high": f"xxhash64(1, {hash_args})",
        "digest_low": f"xxhash64(2, {hash_args})",
    }


def fingerprint(columns: Sequence[str], where: str = "true") -> str:
    """Build SQL for a table checksum that is independent of row order and partitioning.

    Row digests are summed so that duplicate rows do not cancel each other out.
    """
    digest_sums = ", ".join(
        f"sum(if({where}, CAST({hash_expr} AS decimal(28, 0)), NULL))"
        for hash_expr in row_digest(columns).values()
    )
    return f"sha2(concat_ws(':', count(if({where}, 1, NULL)), {digest_sums}), 256)"
