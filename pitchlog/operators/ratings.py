"""Running player ratings: after each match, rating = (performance + rating) / 2.

The update is an affine map r -> r/2 + p/2. Affine maps compose associatively, so a
player's matches are never folded in one task. They are composed by the minute in which they
began, the minutes by day, and the days are applied to the start rating. Every list is as long
as the calendar allows, also for a hot key such as playerId 0, which takes part in every match.
For a player with at most one match a day the result is bit-identical to the plain
sequential fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.functions import codes as C
from pitchlog.functions.time import utc_day

ORDER_TIME = "first_event_time"


def _minute() -> Column:
    return F.floor(F.unix_micros(ORDER_TIME) / F.lit(60_000_000))


def _applied(rating: Column, n: Column, b: Column) -> Column:
    """The rating after n matches that fold from 0 to b."""
    return F.pow(F.lit(0.5), n) * rating + b


def _in_order(order: list[str]) -> Column:
    return F.array_sort(F.collect_list(F.struct(*order, F.col("n").cast("long").alias("n"), "b")))


def composed(maps: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Per group of ``by``: the composite n, b of its maps in ``order``."""
    whole = F.aggregate(
        _in_order(order),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("b")),
        lambda done, x: F.struct((done["n"] + x["n"]).alias("n"), _applied(done["b"], x["n"], x["b"]).alias("b")),
    )
    return maps.groupBy(*by).agg(whole.alias("c")).select(*by, "c.n", "c.b")


def _before(maps: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """``by``, ``order`` and, as n and b, the composite of the maps before each in its group."""
    running = F.expr(
        """aggregate(maps, struct(0L as n, 0D as b, cast(array() as array<struct<n:bigint, b:double>>) as seen),
            (done, x) -> struct(done.n + x.n as n, power(0.5D, x.n) * done.b + x.b as b,
                array_append(done.seen, struct(done.n as n, done.b as b)) as seen)).seen"""
    )
    return (
        maps.groupBy(*by)
        .agg(_in_order(order).alias("maps"))
        .withColumn("seen", running)
        .select(*by, F.inline(F.arrays_zip("maps", "seen")))
        .select(*by, *(F.col(f"maps.{c}").alias(c) for c in order), "seen.n", "seen.b")
    )


def day_composites(performance: DataFrame) -> DataFrame:
    """Per (playerId, day): the number of matches n and b, the day's matches folded from 0."""
    matches = performance.select(
        "playerId", utc_day(ORDER_TIME).alias("day"), _minute().alias("minute"), ORDER_TIME, "matchId",
        F.lit(1).alias("n"), (F.col("performance") / F.lit(2.0)).alias("b"),
    )
    minutes = composed(matches, ["playerId", "day", "minute"], [ORDER_TIME, "matchId"])
    return composed(minutes, ["playerId", "day"], ["minute"])


def with_start_ratings(players: DataFrame, prior: DataFrame | None) -> DataFrame:
    """``players`` with start_rating from ``prior``, 0.5 when absent or null."""
    if prior is None:
        return players.withColumn("start_rating", F.lit(C.RATING_SEED))
    p = prior.select("playerId", F.col("rating").alias("_prior"))
    return (
        players.join(p, "playerId", "left")
        .withColumn("start_rating", F.coalesce("_prior", F.lit(C.RATING_SEED)))
        .drop("_prior")
    )


def final_ratings(performance: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Per player: matches, start_rating and the rating after all matches.

    ``performance`` has one row per (matchId, playerId) with
    ``first_event_time`` (the match's place in the player's order) and
    ``performance``. Matches are folded by first_event_time, then matchId.
    """
    per_player = day_composites(performance).groupBy("playerId").agg(
        F.sum("n").alias("matches"), _in_order(["day"]).alias("days")
    )
    return with_start_ratings(per_player, prior).select(
        "playerId",
        "matches",
        "start_rating",
        F.aggregate("days", F.col("start_rating"), lambda r, x: _applied(r, x["n"], x["b"])).alias("rating"),
    )


def applied(players: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Per player: matches, start_rating and rating, from the composite n, b of all their matches."""
    rating = _applied(F.col("start_rating"), F.col("n"), F.col("b"))
    return with_start_ratings(players, prior).select("playerId", F.col("n").alias("matches"), "start_rating", rating.alias("rating"))


def chemistry(pairs: DataFrame, ratings: DataFrame, score: str | Column | None = None) -> DataFrame:
    """``pairs`` with the ratings of ``player_a`` and ``player_b`` and a chemistry value.

    ``score`` is a column of ``pairs`` to take as chemistry, such as the minutes both shared on the pitch. Without it,
    or where it is null, chemistry is the seed of 0.5.
    """
    rated = pairs.withColumn("chemistry", F.lit(C.CHEMISTRY_SEED) if score is None else F.coalesce(score, F.lit(C.CHEMISTRY_SEED)))
    for side in ("a", "b"):
        own = ratings.select(F.col("playerId").alias(f"player_{side}"), F.col("rating").alias(f"rating_{side}"))
        rated = rated.join(own, f"player_{side}", "left")
    return rated.select(*pairs.columns, "rating_a", "rating_b", "chemistry")


_CHUNK = 512


def _chunked(performance: DataFrame) -> DataFrame:
    """Per match row: its chunk (day, minute, sub) and k, its 1-based place in the chunk, with b_k.

    A chunk is at most ``_CHUNK`` consecutive matches of a player that began in one minute, so
    ``2**k`` stays finite. Within a chunk, the fold from 0 after k matches is
    b_k = 2**-(k+1) * sum_{j<=k} p_j * 2**j, a running window sum.
    """
    minute = Window.partitionBy("playerId", "day", "minute")
    df = (
        performance.select("playerId", "matchId", ORDER_TIME, "performance")
        .withColumns({"day": utc_day(ORDER_TIME), "minute": _minute()})
        .withColumn("_rn", F.row_number().over(minute.orderBy(ORDER_TIME, "matchId")) - 1)
        .withColumn("sub", F.floor(F.col("_rn") / F.lit(_CHUNK)))
        .withColumn("k", (F.col("_rn") % F.lit(_CHUNK) + 1).cast("int"))
    )
    chunk = Window.partitionBy("playerId", "day", "minute", "sub").orderBy("k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scaled = F.sum(F.col("performance") * F.pow(F.lit(2.0), F.col("k"))).over(chunk)
    return df.withColumn("b", scaled * F.pow(F.lit(2.0), -(F.col("k") + 1))).drop("_rn")


def rating_history(performance: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """The rating after every match of every player, with seq numbering matches from 1.

    Within a chunk, the rating after the k-th match is r_in * 2**-k + b_k, where r_in is
    the rating carried into the chunk. It comes from the composites of the chunks before it on
    the same day and of the days before.
    """
    rows = _chunked(performance)
    chunks = rows.groupBy("playerId", "day", "minute", "sub").agg(F.max("k").alias("n"), F.max_by("b", "k").alias("b"))
    days = composed(chunks, ["playerId", "day"], ["minute", "sub"])
    day_starts = with_start_ratings(_before(days, ["playerId"], ["day"]), prior).select(
        "playerId", "day", F.col("n").alias("day_n"), _applied(F.col("start_rating"), F.col("n"), F.col("b")).alias("day_in")
    )
    chunk_starts = (
        _before(chunks, ["playerId", "day"], ["minute", "sub"])
        .join(day_starts, ["playerId", "day"])
        .select(
            "playerId", "day", "minute", "sub",
            (F.col("day_n") + F.col("n")).alias("matches_before"),
            _applied(F.col("day_in"), F.col("n"), F.col("b")).alias("rating_in"),
        )
    )
    return rows.join(chunk_starts, ["playerId", "day", "minute", "sub"]).select(
        "playerId",
        "matchId",
        (F.col("matches_before") + F.col("k")).cast("int").alias("seq"),
        ORDER_TIME,
        "performance",
        (F.col("rating_in") * F.pow(F.lit(2.0), -F.col("k")) + F.col("b")).alias("rating"),
    )
