"""Join helpers: size-checked broadcasts and narrowest-level lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for a side that is broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for the
    small dimensions it is meant for; a side beyond the bound is returned
    unmarked and Spark plans a shuffle join for it instead.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def resolve_levels(
    df: DataFrame,
    rules: DataFrame,
    levels: Sequence[tuple[str, Column]],
    keys: Sequence[tuple[Column, str]],
    values: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Attach to each row of ``df`` the narrowest non-null rule value per column.

    ``rules`` holds one row per (level, level_key, rule keys...) with one
    column per value in ``values`` (already averaged over ties).  ``levels``
    lists (level name, expression on ``df`` giving that level's key) from the
    narrowest to the widest; ``keys`` pairs an expression on ``df`` with the
    rule column it must equal.  Each level is one left join; the values are
    then coalesced narrowest first, so no shuffle of ``df`` is needed when the
    rule side is small enough to broadcast.
    """
    out = df
    names = []
    # One size check for the whole rule table; each level's side is a slice of it.
    small = fits_broadcast(rules)
    for i, (level, key_expr) in enumerate(levels):
        side = rules.where(F.col("level") == level).drop("level")
        renamed = side.select(
            F.col("level_key").alias(f"_lk{i}"),
            *[F.col(rc).alias(f"_k{i}_{j}") for j, (_, rc) in enumerate(keys)],
            *[F.col(v).alias(f"_v{i}_{v}") for v in values],
        )
        cond = key_expr == F.col(f"_lk{i}")
        for j, (expr, _) in enumerate(keys):
            cond = cond & (expr == F.col(f"_k{i}_{j}"))
        out = out.join(F.broadcast(renamed) if small else renamed, cond, "left")
        names.append(i)
    resolved = {
        f"{prefix}{v}": F.coalesce(*[F.col(f"_v{i}_{v}") for i in names]) for v in values
    }
    drop = [c for c in out.columns if c.startswith("_lk") or c.startswith("_k") or c.startswith("_v")]
    return out.withColumns(resolved).drop(*drop)


def resolve_scoped_key(df: DataFrame, keys: DataFrame, col: str, scopes: Sequence[str],
                       out: str | None = None) -> DataFrame:
    """Resolve ``col`` (e.g. a fuel name ``x``) against the ID column ``id`` of
    ``keys``: the first of ``<scope>_x`` over ``scopes`` (narrowest first, e.g.
    plant, zone, market, country), then the global ``x``, that exists; a value
    matching none is kept as it is.  One equi-join per candidate on a side
    broadcast after a size check, so ``df`` is never shuffled."""
    ids = keys.select(F.col("id")).distinct()
    small = fits_broadcast(ids)
    result = df
    cands = [F.concat(F.col(s), F.lit("_"), F.col(col)) for s in scopes] + [F.col(col)]
    for i, cand in enumerate(cands):
        side = ids.select(F.col("id").alias(f"_id{i}"))
        result = result.join(F.broadcast(side) if small else side, cand == F.col(f"_id{i}"), "left")
    resolved = F.coalesce(*[F.col(f"_id{i}") for i in range(len(cands))], F.col(col))
    return result.withColumn(out or col, resolved).drop(*[f"_id{i}" for i in range(len(cands))])


def derived_self_join(df: DataFrame, name: str, rewrite, cols: Sequence[str], prefix: str = "sibling_") -> DataFrame:
    """Attach to each row the columns ``cols`` of the row whose ``name`` equals
    ``rewrite(name)`` (a Column function, e.g. a chain of ``regexp_replace``);
    rows without such a sibling get nulls."""
    sib = df.select(F.col(name).alias("_sib"), *[F.col(c).alias(f"{prefix}{c}") for c in cols]).dropDuplicates(["_sib"])
    return df.join(sib, rewrite(F.col(name)) == F.col("_sib"), "left").drop("_sib")
