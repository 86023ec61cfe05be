"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among sampling rates capped at ``max_repeats`` that meet each source's token target, the rates
``min(max_repeats, exp(tilt * size))`` minimize KL divergence from sampling every document once.
The per-source tilts solve the convex dual problem. They are found with Newton's method, using one
distributed aggregation per iteration to compute the gradient and the diagonal Hessian.

Rates are then rounded to integer copy counts so that rounding errors cancel within each source.
Every step after the first pass operates on counts, so sources can be arbitrarily large. The source
table is never collected to the driver, so it can be high-cardinality (e.g. every host in a crawl).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gridmatch.llm.frames import nest_row, with_group_index, unnest_row
from gridmatch.operators.lookup import LookupTable
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.session import materialize, materialize_with_metrics

_NUM_HASH_BUCKETS = 4096
_MAX_ITERATIONS = 100
_BYTES_PER_TASK = 8 * 2**20


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    return zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def weights_by_name(weights: Mapping[str | None, float], default: float = 0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by name with nulls last."""
    return get(lit(list(weights)), (col("place") % len(weights)).cast("int"))


@dataclass(frozen=True)
class SourceMixer:
    """Resamples documents with ``doc_id``, ``text`` and ``source`` columns to target weights.

    Null is treated as its own source. Documents of size 0 or null are dropped. Rounding is based on
    a hash of the id and text, so it is deterministic and duplicate rows get the same copy count.
    Empty input returns an empty result.

    :param weight: per-source weight expression over ``source``, ``source_size`` or ``place`` (the
        index in name order); see :func:`weights_by_name`. Null or negative weights count as 0.
    :param size: per-document size expression, in words or tokens.
    :param budget: the output size, as a multiple of the corpus size.
    :param max_repeats: the maximum copies per document. Each target is capped at this multiple of
        the source's size, and the excess is redistributed to the other sources by weight.
    :param tolerance: convergence threshold for Newton's method, as the relative error of a source's
        expected size.
    """

    weight: Column
    size: Column
    budget: float = 1.0
    max_repeats: int = 2
    tolerance: float = 1e-4
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row. Other input columns are dropped.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``,
        the document's sampling ``rate`` and its integer number of ``copies``.
        """
        sizes = materialize(docs.select("doc_id", *self._measures()))
        columns = "size", "source_size", "target", "rate", "copies"
        return self._with_copies(sizes, sizes).select("doc_id", "key.source", *columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus, repeating each row ``copies`` times with columns intact."""
        sizes = materialize(docs.select(*self._measures()))
        df = self._with_copies(
            nest_row(docs, **dict(zip(sizes.columns, self._measures()))), sizes
        )
        return unnest_row(df.select("_row", explode(array_repeat(lit(0), "copies"))))

    def _measures(self) -> list[Column]:
        row_hash = xxhash64(lit(self.seed), "doc_id", "text")
        return [
            ((shiftrightunsigned(row_hash, 12) + 0.5) / 2**52).alias("draw"),
            struct(col("source").cast("string").alias("source")).alias("key"),
            greatest(self.size, lit(0)).cast("bigint").alias("size"),
        ]

    def _with_copies(self, df: DataFrame, sizes: DataFrame) -> DataFrame:
        counts = _compact(LookupTable.measured(sizes.groupBy("key", "size").count()))
        sources = self._solve(counts, self._targets(counts))
        thresholds = _compute_rounding_thresholds(
            self._with_ticket(sources.join(sizes, ["key"]))
        )
        source_params = LookupTable.measured(
            sources.rows.join(thresholds, "key", "left")
        )
        rounded_up = expr(
            "fraction > 0 AND ticket < coalesce(get(cuts, octave), 0)"
        ).cast("int")
        copies = floor("rate").cast("int") + rounded_up
        return self._with_ticket(source_params.join(df, ["key"])).withColumn(
            "copies", copies
        )

    def _weighted_sources(self, counts: DataFrame) -> DataFrame:
        sizes = counts.groupBy("key").agg(expr("sum(size * count) AS source_size"))
        keyed_df = sizes.selectExpr(
            "*", "key.source", "key.source IS NULL AS unnamed", "0 AS corpus"
        )
        indexed_df = with_group_index(
            OrderedGroups.of(keyed_df, ["corpus"], ["unnamed", "source"]), "place"
        )
        weight = greatest(self.weight.cast("double"), lit(0.0))
        return indexed_df.select("key", "source_size", weight.alias("weight"))

    def _targets(self, counts: DataFrame) -> DataFrame:
        """Compute each source's target by water-filling: ``min(limit, weight * level)``.

        Each pass redistributes the remaining budget among the uncapped sources, until the level
        converges.
        """
        sources, total_size = materialize_with_metrics(
            self._weighted_sources(counts), "sum(source_size)"
        )
        weight = col("weight")
        limit = self.max_repeats * col("source_size")

        def compute_next_level(level: float) -> float:
            is_capped = limit <= weight * level
            remaining = self.budget * total_size - F.sum(
                when(is_capped, limit).otherwise(0)
            )
            return (
                sources.agg(
                    try_divide(remaining, F.sum(when(~is_capped, weight)))
                ).first()[0]
                or 0
            )

        level = 0.0
        while (next_level := compute_next_level(level)) > level:
            level = next_level
        return sources.select(
            "key", "source_size", least(limit, weight * level).alias("target")
        )

    def _rate(self) -> Column:
        return expr(f"""CASE WHEN size = 0 OR target = 0 THEN 0
                WHEN target >= {self.max_repeats} * source_size THEN {self.max_repeats}
                ELSE least({self.max_repeats}, exp(tilt * size)) END""")

    def _solve(self, counts: DataFrame, targets: DataFrame) -> LookupTable:
        """Solve for each source's ``tilt`` and add it along with the residual ``shortfall``.

        Newton's method is applied to the log of the constraint, which is nearly linear. The tilt is
        bracketed by ``low`` and ``high``; steps outside the bracket fall back to bisection.
        """
        log_ratio = "zeroifnull(ln(try_divide(target, source_size)))"
        init_exprs = (
            "0D AS tilt",
            f"least(0, {log_ratio}) AS low",
            f"greatest(0, {log_ratio}) AS high",
        )
        sources = LookupTable.measured(
            targets.selectExpr("*", *init_exprs, "0D AS shortfall")
        )
        expected = col("count") * col("size") * self._rate()
        slope = when(
            expr(f"exp(tilt * size) <= {self.max_repeats}"), expected * col("size")
        )
        for _ in range(_MAX_ITERATIONS):
            updated_df = (
                sources.join(counts, ["key"])
                .groupBy(*sources.rows.drop("shortfall").columns)
                .agg(F.sum(expected).alias("expected"), F.sum(slope).alias("slope"))
                .transform(self._newton_step)
                .coalesce(_estimate_num_partitions(sources))
            )
            df, num_unconverged = materialize_with_metrics(
                updated_df, f"count_if({self._is_unsettled})"
            )
            sources = replace(sources, rows=df)
            if not num_unconverged:
                return sources
        raise ArithmeticError(
            f"{num_unconverged} sources are not within the tolerance of their targets"
        )

    @property
    def _is_unsettled(self) -> str:
        return f"abs(shortfall) > {self.tolerance}D * target"

    def _newton_step(self, sums: DataFrame) -> DataFrame:
        bracketed = sums.selectExpr(
            "* EXCEPT (low, high)",
            "target - expected AS shortfall",
            "if(expected < target, tilt, low) AS low",
            "if(expected > target, tilt, high) AS high",
            "tilt - try_divide(ln(try_divide(expected, target)) * expected, slope) AS newton",
        )
        next_tilt = "if(newton BETWEEN low AND high, newton, (low + high) / 2)"
        tilt = f"if({self._is_unsettled}, {next_tilt}, tilt) AS tilt"
        passthrough_cols = "key", "source_size", "target"
        return bracketed.selectExpr(*passthrough_cols, tilt, "low", "high", "shortfall")

    def _with_ticket(self, df: DataFrame) -> DataFrame:
        """Add ``rate``, its ``fraction``, ``octave`` (the log2 size bucket) and ``ticket``.

        ``ticket`` is the bucketed Pareto sampling rank (Rosen, 1997). It falls in the lower half of
        its range with probability ``fraction``, so rounding up below a threshold near the midpoint
        approximates the sampling rates.
        """
        odds = "draw * (1 - fraction)"
        rank_expr = (
            f"floor({_NUM_HASH_BUCKETS} * {odds} / ({odds} + fraction * (1 - draw)))"
        )
        rates_df = df.withColumn("rate", self._rate()).withColumn(
            "fraction", col("rate") % 1
        )
        return rates_df.selectExpr(
            "*", "length(bin(size)) AS octave", f"{rank_expr} AS ticket"
        )


def _estimate_num_partitions(table: LookupTable) -> int:
    return 1 + table.max_bytes // _BYTES_PER_TASK


def _compact(table: LookupTable) -> DataFrame:
    """Coalesce the table based on its size and materialize it, since every iteration reads it."""
    return materialize(table.rows.coalesce(_estimate_num_partitions(table)))


def _compute_rounding_thresholds(ranked_df: DataFrame) -> DataFrame:
    """Compute the ``ticket`` threshold for rounding up, per source and size bucket.

    Group size is bounded: each source has at most one row per size bucket (up to 64) and
    ``ticket`` value, regardless of how many documents it has.
    """
    tallies = ranked_df.groupBy("key.source", "target", "octave", "ticket").agg(
        expr("sum(size * floor(rate)) AS certain"),
        expr("sum(size * ceil(fraction)) AS undecided"),
        expr("sum(size * fraction) AS owed"),
    )
    thresholds = tallies.groupBy("source").applyInPandas(
        _diffuse_rounding_error, "source string, cuts array<int>"
    )
    return thresholds.select(struct("source").alias("key"), "cuts")


def _diffuse_rounding_error(tallies: pd.DataFrame) -> pd.DataFrame:
    """Choose a threshold per size bucket, carrying the rounding error over to smaller buckets.

    Each threshold leaves the deficit closest to the expected contribution of the smaller buckets.
    That contribution is bounded by rounding all of them down or all of them up, so thresholds whose
    error they cannot absorb rank last. The deficit is an integer so that floating-point error
    cannot decide a tie.
    """
    thresholds = np.zeros(tallies["octave"].max() + 1, np.int32)
    deficit = round(tallies["target"].iat[0]) - tallies["certain"].sum()
    sorted_pdf = tallies.sort_values(["octave", "ticket"], ascending=[False, True])
    for bucket, bucket_pdf in sorted_pdf.groupby("octave", sort=False):
        smaller_pdf = sorted_pdf[sorted_pdf["octave"] < bucket]
        residuals = deficit - np.append(0, bucket_pdf["undecided"].cumsum())
        unrecoverable_error = np.abs(
            residuals - residuals.clip(0, smaller_pdf["undecided"].sum())
        )
        best = np.lexsort(
            [np.abs(residuals - smaller_pdf["owed"].sum()), unrecoverable_error]
        )[0]
        thresholds[bucket], deficit = (
            np.append(0, bucket_pdf["ticket"] + 1)[best],
            residuals[best],
        )
    return pd.DataFrame({"source": [tallies["source"].iat[0]], "cuts": [thresholds]})
