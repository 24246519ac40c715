"""Sainte-Lague (Webster) apportionment of any number of seats among any number of parties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from housetide.operators.ranking import weight_below


def apportion(parties: DataFrame, house_sizes: Sequence[int]) -> DataFrame:
    """Allocate ``seats`` to each ``party`` per ``house``, a zero-based index into ``house_sizes``.

    ``parties`` has one row per ``party`` with its ``votes``. Seats go to the highest quotients
    votes / 1, votes / 3, votes / 5 and so on, with ties broken by ascending party. A party therefore
    never loses seats as the house grows. Parties without votes are omitted.

    The quotients are not fully enumerated. With n parties, each gets at least its rounded share of
    a house that is n/2 seats smaller, and at most that of one n/2 larger. Only the seats between
    those bounds are ranked, about 3n regardless of house size.
    """
    eligible_parties = parties.filter("votes > 0")
    party_count, total_votes = eligible_parties.agg(count("*"), F.sum("votes")).first()

    def rounded_share(extra_seats: float) -> Column:
        return floor(
            col("votes") / (total_votes or 1) * (col("size") + extra_seats) + 0.5
        )

    # Widen each bound by one seat to allow for rounding errors.
    min_seats = rounded_share(-party_count / 2) - 1
    max_seats = rounded_share(party_count / 2) + 1
    # A party's first row represents all its guaranteed seats and ranks above every quotient.
    is_contested = col("place") > 0
    quotient = when(is_contested, col("votes") / (2 * col("seat") - 1)).otherwise(
        float("inf")
    )
    candidate_seats = (
        eligible_parties.select(
            "party", "votes", posexplode(lit(list(house_sizes))).alias("house", "size")
        )
        .withColumn("seats", sequence(greatest(min_seats, lit(0)), max_seats))
        .select("*", posexplode("seats").alias("place", "seat"))
        .select(
            "house",
            "size",
            struct((-quotient).alias("rank"), "party").alias("claim"),
            when(is_contested, 1).otherwise(col("seat")).alias("seats"),
        )
    )
    allocated_seats = when(col("weight_below") < col("size"), col("seats")).otherwise(0)
    return (
        weight_below(candidate_seats, ["house"], "claim", "seats")
        .groupBy("house", col("claim.party").alias("party"))
        .agg(F.sum(allocated_seats).alias("seats"))
    )
